WITH texts AS (
    SELECT CAST(COLUMNS(* EXCLUDE (ingest_year, ingest_month, ingest_day, ingest_hour)) AS VARCHAR) FROM raw_events
), counted AS (
    SELECT column_name, value, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT column_name,
       CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_values,
       CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS empty_values,
       count(value) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM (SELECT column_name FROM (DESCRIBE raw_events) WHERE column_name NOT LIKE 'ingest%')
LEFT JOIN counted USING (column_name)
GROUP BY column_name
