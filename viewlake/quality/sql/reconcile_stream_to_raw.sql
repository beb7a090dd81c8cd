WITH logged AS (
    SELECT doc ->> 'event_id' AS event_id, count(*) AS n FROM log_rows WHERE event_id IS NOT NULL GROUP BY ALL
), landed AS (
    SELECT event_id, count(*) AS n, max(ingest_date) AS last_landed FROM app_rows GROUP BY event_id
)
SELECT event_id, coalesce(logged.n, 0) AS log_copies, coalesce(landed.n, 0) AS raw_copies,
       CASE WHEN raw_copies = 0 THEN 'lost' WHEN log_copies = 0 THEN 'unlogged' ELSE 'repeated' END AS status
FROM logged FULL JOIN landed USING (event_id)
WHERE (log_copies > 0 OR last_landed >= (SELECT CAST(min(arrival) AS DATE) FROM log_rows))
  AND NOT (log_copies = 1 AND raw_copies = 1)
