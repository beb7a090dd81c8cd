SELECT title_id, count(*) FILTER (event_type = 'complete') / count(*) AS completion_rate
FROM raw_events
GROUP BY title_id
ORDER BY completion_rate DESC, title_id NULLS LAST
LIMIT 20
