SELECT title_id, count(*) AS views
FROM playback_events
WHERE event_type = 'PLAY_START'
GROUP BY title_id
ORDER BY views DESC, title_id NULLS LAST
LIMIT 10
