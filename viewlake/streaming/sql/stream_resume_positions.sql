SELECT user_id, profile_id, title_id, event_ts, playback_position_sec
FROM player_rows
WHERE user_id IS NOT NULL AND title_id IS NOT NULL AND time IS NOT NULL AND playback_position_sec >= 0
QUALIFY row_number() OVER (PARTITION BY user_id, profile_id, title_id ORDER BY event_ts DESC,
    playback_position_sec DESC) = 1
