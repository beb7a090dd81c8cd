WITH fields AS (
    SELECT ingest_date, event_id, 'position_seconds' AS column_name,
           kind IN ('play', 'pause', 'seek', 'stop') AS belongs,
           position_seconds IS NOT NULL AS filled, position_seconds BETWEEN 0 AND 3600 AS in_range
    FROM app_rows
    UNION ALL
    SELECT ingest_date, event_id, 'duration_seconds', kind IN ('play', 'seek'),
           duration_seconds IS NOT NULL, duration_seconds BETWEEN 5 AND 600
    FROM app_rows
    UNION ALL
    SELECT ingest_date, event_id, 'search_query', kind = 'search', search_query IS NOT NULL, true FROM app_rows
)
SELECT ingest_date, column_name,
       CASE WHEN belongs AND NOT filled THEN 'missing'
            WHEN belongs AND NOT in_range THEN 'out_of_range'
            WHEN belongs IS NOT TRUE AND filled THEN 'unexpected' END AS rule_name,
       count(*) AS failures, min(event_id) AS example_event_id
FROM fields
WHERE rule_name IS NOT NULL
GROUP BY ALL
