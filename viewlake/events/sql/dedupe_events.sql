SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM raw_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_year, ingest_month, ingest_day, ingest_hour) = 1
