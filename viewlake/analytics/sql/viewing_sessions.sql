WITH marked AS (
    SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time) >= INTERVAL 30 MINUTE, true) AS opens
    FROM app_rows
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), numbered AS (
    SELECT *, count_if(opens) OVER so_far AS session_no
    FROM marked
    WINDOW so_far AS (PARTITION BY user_id ORDER BY time, opens DESC ROWS UNBOUNDED PRECEDING)
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (kind = 'play') AS plays,
       count(DISTINCT event_id) FILTER (kind = 'complete') AS completes,
       count(DISTINCT title_id) FILTER (kind = 'play') AS titles
FROM numbered
GROUP BY user_id, session_no
