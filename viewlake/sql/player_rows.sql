-- Player events with their UTC time, dates and tidied type.
SELECT *, CAST(time AS DATE) AS event_date
FROM (
    SELECT *,
           CASE WHEN event_ts BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(event_ts * 1000000) END AS time,
           make_date(ingest_year, ingest_month, ingest_day) AS ingest_date,
           trim(lower(event_type), ' ') AS kind,
           CASE WHEN json_valid(raw_payload) AND regexp_matches(raw_payload, '^\s*\{') THEN raw_payload END AS payload
    FROM playback_events
)
