SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag_sec, lags[(95 * len(lags) + 99) // 100] AS p95_lag_sec
FROM (
    SELECT shard_id, CAST(arrival AS DATE) AS arrival_date, count(*) AS records,
           CAST(sum(strlen(data)) AS BIGINT) AS data_bytes, count(*) FILTER (lag > 900) AS late_records,
           list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
    FROM (SELECT *, CAST(floor(epoch(arrival)) - floor(epoch(time)) AS BIGINT) AS lag FROM log_rows)
    GROUP BY ALL
)
