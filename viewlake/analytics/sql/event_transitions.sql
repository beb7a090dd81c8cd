WITH neighbours AS (
    SELECT kind AS from_type, lead(kind) OVER in_order AS to_type, lead(time) OVER in_order - time AS gap
    FROM (SELECT DISTINCT user_id, profile_id, time, event_id, kind FROM app_rows)
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND kind IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id, profile_id ORDER BY time, event_id, kind)
)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM neighbours
WHERE gap < INTERVAL 30 MINUTE
GROUP BY from_type, to_type
