-- Log records with their data as doc if it is one JSON object, and the first usable of its times.
SELECT * EXCLUDE (epoch_seconds, iso_times),
       coalesce(
           CASE WHEN epoch_seconds BETWEEN -62135596800 AND 253402300799
               THEN make_timestamp(epoch_seconds * 1000000) END,
           iso_times[1],
           iso_times[2]
       ) AS time
FROM (
    SELECT *,
           try_cast(regexp_extract(doc ->> 'event_ts', '^[+-]?\d+$') AS BIGINT) AS epoch_seconds,
           list_transform([trim(doc ->> 'event_timestamp', ' '), trim(doc ->> 'event_time', ' ')], lambda text:
               make_timestamp(epoch_us(try_cast(CASE
                   WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN text || ' 00:00:00Z'
                   WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ][\d:.]+') THEN text || 'Z'
                   WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)') THEN text
               END AS TIMESTAMPTZ)))
           ) AS iso_times,
           CASE trim(lower(doc ->> 'event_type'), ' ')
               WHEN 'play_start' THEN 'play'
               WHEN 'play_stop' THEN 'stop'
               ELSE trim(lower(doc ->> 'event_type'), ' ')
           END AS kind
    FROM (
        SELECT *,
               make_timestamp(epoch_us(arrival_ts)) AS arrival,
               CASE WHEN json_valid(data) AND regexp_matches(data, '^\s*\{') THEN data END AS doc
        FROM stream_records
    )
)
