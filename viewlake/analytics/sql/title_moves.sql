SELECT source, target, count(*) AS weight
FROM (
    SELECT title_id AS source, lead(title_id) OVER (PARTITION BY user_id ORDER BY event_ts, title_id) AS target
    FROM player_rows
    WHERE event_type = 'PLAY_START' AND user_id IS NOT NULL AND title_id IS NOT NULL AND time IS NOT NULL
    GROUP BY user_id, event_ts, title_id
)
WHERE source <> target
GROUP BY source, target
