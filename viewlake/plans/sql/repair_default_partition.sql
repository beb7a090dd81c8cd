SELECT user_id, profile_id, title_id, event_type, event_ts,
       CASE date_source WHEN 'milliseconds' THEN CAST(make_timestamp(event_ts * 1000) AS DATE)
                        WHEN 'payload' THEN CAST(make_timestamp(sent * 1000000) AS DATE)
                        ELSE ingest_date END AS event_date,
       date_source
FROM (
    SELECT *, try_cast(regexp_extract(payload ->> 'event_ts', '^[+-]?\d+$') AS BIGINT) AS sent,
           CASE WHEN event_ts > 0 AND length(CAST(event_ts AS VARCHAR)) = 13 THEN 'milliseconds'
                WHEN sent BETWEEN -62135596800 AND 253402300799 THEN 'payload'
                ELSE 'ingest' END AS date_source
    FROM player_rows
    WHERE event_date IS NULL
)
