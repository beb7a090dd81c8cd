SELECT ingest_date, count(*) AS total_rows,
       count(*) FILTER (time IS NULL OR user_id IS NULL OR title_id IS NULL) AS bad_rows,
       CASE WHEN bad_rows * 20 > total_rows THEN 'held' ELSE 'published' END AS status,
       CASE WHEN status = 'held' THEN 0 ELSE total_rows - bad_rows END AS published_rows,
       total_rows - published_rows AS quarantined_rows
FROM app_rows
GROUP BY ingest_date
