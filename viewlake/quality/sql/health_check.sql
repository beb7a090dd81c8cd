SELECT count(*) AS raw_rows,
       max(ingest_date) FILTER (ingest_date <= DATE '2026-02-01') AS latest_ingest_date,
       max(latest) AS latest_event_date,
       count(*) FILTER (event_date = latest) AS latest_date_rows,
       count(*) FILTER (event_date > DATE '2026-02-01') AS future_rows,
       count(*) FILTER (event_date IS NULL) AS null_date_rows,
       CAST(7 - count(DISTINCT event_date) FILTER (event_date BETWEEN '2026-01-26' AND '2026-02-01') AS INTEGER)
           AS missing_days,
       latest_ingest_date IS NOT DISTINCT FROM DATE '2026-02-01' AND missing_days = 0 AS healthy
FROM (SELECT *, max(event_date) FILTER (event_date <= DATE '2026-02-01') OVER () AS latest FROM player_rows)
