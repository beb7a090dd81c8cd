SELECT event_id, event_type, kept_position AS position_seconds, kept_duration AS duration_seconds,
       kept_query AS search_query,
       CAST(kept_position IS DISTINCT FROM sent.position_seconds AS INTEGER)
           + CAST(kept_duration IS DISTINCT FROM sent.duration_seconds AS INTEGER)
           + CAST(kept_query IS DISTINCT FROM sent.search_query AS INTEGER) AS cleared_fields
FROM (
    SELECT *,
           CASE WHEN kind IN ('play', 'pause', 'seek', 'stop') AND position_seconds BETWEEN 0 AND 3600
                THEN position_seconds END AS kept_position,
           CASE WHEN kind IN ('play', 'seek') AND duration_seconds BETWEEN 5 AND 600 THEN duration_seconds END
               AS kept_duration,
           CASE WHEN kind = 'search' THEN search_query END AS kept_query
    FROM app_rows
) sent
