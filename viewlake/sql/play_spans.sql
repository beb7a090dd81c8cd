-- Stretches of playing, in epoch seconds, from starts_at up to but not including ends_at.
SELECT user_id, title_id, event_date, event_ts AS starts_at,
       lead(event_ts) OVER (PARTITION BY user_id, profile_id, title_id ORDER BY event_ts) AS ends_at
FROM player_rows
WHERE kind IN ('play_start', 'seek', 'pause', 'play_stop')
  AND user_id IS NOT NULL AND title_id IS NOT NULL AND time IS NOT NULL
GROUP BY user_id, profile_id, title_id, event_date, event_ts
QUALIFY ends_at - starts_at <= 3600 AND NOT bool_or(kind IN ('pause', 'play_stop'))
