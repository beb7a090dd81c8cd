WITH steps AS (SELECT * FROM app_rows WHERE user_id IS NOT NULL AND time IS NOT NULL),
plays AS (
    SELECT p.* FROM steps p
    SEMI JOIN steps s ON s.kind = 'search' AND s.user_id = p.user_id AND s.event_date = p.event_date AND s.time < p.time
    WHERE p.kind = 'play'
), completions AS (
    SELECT c.* FROM steps c
    SEMI JOIN plays p ON p.user_id = c.user_id AND p.event_date = c.event_date AND p.title_id = c.title_id
        AND p.time < c.time
    WHERE c.kind = 'complete'
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (kind = 'search') AS searched,
       count(DISTINCT user_id) FILTER (kind = 'play') AS played,
       count(DISTINCT user_id) FILTER (kind = 'complete') AS completed
FROM (SELECT * FROM steps WHERE kind = 'search' UNION ALL SELECT * FROM plays UNION ALL SELECT * FROM completions)
GROUP BY event_date
