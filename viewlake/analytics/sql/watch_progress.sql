SELECT *, CASE WHEN max_position_sec > total_duration_sec THEN 1 ELSE max_position_sec / total_duration_sec END
           AS progress
FROM (
    SELECT user_id, title_id,
           max(playback_position_sec) FILTER (playback_position_sec >= 0) AS max_position_sec,
           max(total_duration_sec) FILTER (total_duration_sec > 0) AS total_duration_sec
    FROM playback_events
    WHERE user_id IS NOT NULL AND title_id IS NOT NULL
    GROUP BY user_id, title_id
)
