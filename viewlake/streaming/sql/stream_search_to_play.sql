SELECT s.event_id AS search_event_id, s.user_id, s.time AS search_time, p.event_id AS play_event_id, p.time AS play_time
FROM (SELECT DISTINCT event_id, user_id, time FROM app_rows WHERE kind = 'search') s
LEFT JOIN (SELECT * FROM app_rows WHERE kind = 'play') p
    ON p.user_id = s.user_id AND p.time > s.time AND p.time <= s.time + INTERVAL 10 MINUTE
WHERE s.user_id IS NOT NULL AND s.time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.event_id, s.user_id, s.time ORDER BY p.time, p.event_id) = 1
