SELECT sequence_number, doc ->> 'user_id' AS user_id, doc ->> 'title_id' AS title_id,
       doc ->> 'event_type' AS event_type,
       doc ->> 'device_type' AS device_type, doc ->> 'country' AS country, time AS event_timestamp,
       try_cast(trunc(try_cast(regexp_extract(doc ->> 'duration_sec', '^[\d.eE+-]+$') AS DOUBLE)) AS INTEGER)
           AS duration_sec,
       CAST(time AS DATE) AS event_date
FROM log_rows
WHERE doc IS NOT NULL
