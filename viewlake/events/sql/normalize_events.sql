SELECT sequence_number,
       doc ->> 'event_id' AS event_id,
       regexp_replace(doc ->> 'user_id', '^(\d+)$', 'user_\1') AS user_id,
       doc ->> 'profile_id' AS profile_id,
       regexp_replace(coalesce(doc ->> 'title_id', doc ->> 'content_id'), '^(\d+)$', 'title_\1') AS title_id,
       kind AS event_type,
       time AS event_timestamp,
       trim(lower(doc ->> 'device_type'), ' ') AS device_type,
       doc ->> 'country' AS country,
       numbers[1] AS position_sec,
       numbers[2] AS duration_sec,
       numbers[3] AS total_duration_sec,
       doc ->> 'search_query' AS search_query
FROM (
    SELECT *,
           list_transform(
               [
                   coalesce(doc ->> 'position_seconds', doc ->> 'playback_position_sec'),
                   coalesce(doc ->> 'duration_sec', doc ->> 'duration_seconds'),
                   doc ->> 'total_duration_sec'
               ],
               lambda text: try_cast(trunc(try_cast(regexp_extract(text, '^[\d.eE+-]+$') AS DOUBLE)) AS INTEGER)
           ) AS numbers
    FROM log_rows
    WHERE doc IS NOT NULL
)
