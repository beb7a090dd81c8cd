SELECT date_trunc('hour', time) AS event_hour, coalesce(genre, 'unknown') AS genre, count(*) AS plays
FROM player_rows LEFT JOIN titles USING (title_id)
WHERE event_type = 'PLAY_START' AND time IS NOT NULL
GROUP BY 1, 2
