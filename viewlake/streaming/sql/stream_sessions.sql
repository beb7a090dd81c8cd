WITH marked AS (
    SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) >= 1800, true) AS opens
    FROM player_rows
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), numbered AS (
    SELECT *, count_if(opens) OVER so_far AS session_no
    FROM marked
    WINDOW so_far AS (PARTITION BY user_id ORDER BY event_ts, opens DESC ROWS UNBOUNDED PRECEDING)
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'PLAY_START') AS plays
FROM numbered
GROUP BY user_id, session_no
