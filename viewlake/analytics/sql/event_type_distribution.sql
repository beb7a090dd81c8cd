SELECT event_type, count(*) AS events
FROM playback_events
GROUP BY event_type
ORDER BY events DESC, event_type NULLS LAST
