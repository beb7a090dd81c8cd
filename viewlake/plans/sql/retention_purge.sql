SELECT event_date, count(*) FILTER (coalesce(event_date, ingest_date) < DATE '2026-01-02') AS rows_deleted,
       count(*) - rows_deleted AS rows_kept
FROM player_rows
GROUP BY event_date
