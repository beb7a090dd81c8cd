WITH marked AS (
    SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) >= 1800, true) AS opens
    FROM player_rows
    WHERE user_id IS NOT NULL AND time IS NOT NULL
)
SELECT user_id, profile_id, title_id, event_type, event_ts,
       CAST(count_if(opens) OVER so_far AS BIGINT) AS session_no,
       user_id || '-' || max(CASE WHEN opens THEN event_ts END) OVER so_far AS session_id
FROM marked
WINDOW so_far AS (PARTITION BY user_id ORDER BY event_ts, opens DESC ROWS UNBOUNDED PRECEDING)
UNION ALL
SELECT user_id, profile_id, title_id, event_type, event_ts, NULL, NULL
FROM player_rows
WHERE user_id IS NULL OR time IS NULL
