WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY)) AS DATE) AS event_date
    FROM player_rows
), daily AS (
    SELECT event_date, count(ingest_date) AS events
    FROM calendar LEFT JOIN player_rows USING (event_date) GROUP BY event_date
), compared AS (
    SELECT *,
           CASE WHEN count(*) OVER week = 7 THEN avg(events) OVER week END AS baseline_mean,
           CASE WHEN count(*) OVER week = 7 THEN stddev_samp(events) OVER week END AS baseline_stddev
    FROM daily
    WINDOW week AS (ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(abs(events - baseline_mean) > 3 * baseline_stddev, false) AS is_anomaly FROM compared
