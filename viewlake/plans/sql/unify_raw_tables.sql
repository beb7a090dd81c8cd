SELECT source, user_id, profile_id, title_id,
       CASE kind WHEN 'play_start' THEN 'play' WHEN 'play_stop' THEN 'stop' ELSE kind END AS event_type,
       time AS event_timestamp, trim(lower(device_type), ' ') AS device_type, country, position_sec, event_date
FROM (
    SELECT 'app' AS source, user_id, profile_id, title_id, kind, time, device_type, country,
           position_seconds AS position_sec, event_date
    FROM app_rows
    UNION ALL
    SELECT 'player', 'user_' || user_id, profile_id, 'title_' || title_id, kind, time, device_type, country,
           playback_position_sec, event_date
    FROM player_rows
)
