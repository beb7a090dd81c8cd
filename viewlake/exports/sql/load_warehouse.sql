SELECT 'processed_events' AS table_name, event_date, count(*) AS row_count FROM player_rows GROUP BY event_date
UNION ALL
SELECT 'curated_daily_user_title', event_date, count(*)
FROM (SELECT DISTINCT event_date, user_id, title_id FROM app_rows)
GROUP BY event_date
