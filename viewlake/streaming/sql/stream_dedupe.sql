SELECT DISTINCT * EXCLUDE (ingest_year, ingest_month, ingest_day, ingest_hour) FROM raw_events
