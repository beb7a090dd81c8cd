SELECT 'raw_events' AS table_name, (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE raw_events)) AS column_count,
       (SELECT count(*) FROM raw_events) AS row_count
UNION ALL
SELECT 'playback_events', (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE playback_events)),
       (SELECT count(*) FROM playback_events)
UNION ALL
SELECT 'titles', (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE titles)), (SELECT count(*) FROM titles)
