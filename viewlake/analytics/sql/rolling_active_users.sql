WITH active AS (SELECT DISTINCT user_id, event_date FROM app_rows WHERE user_id IS NOT NULL AND event_date IS NOT NULL)
SELECT days.event_date,
       count(DISTINCT user_id) FILTER (active.event_date = days.event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active.event_date > days.event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT event_date FROM active) days
JOIN active ON active.event_date BETWEEN days.event_date - 27 AND days.event_date
GROUP BY days.event_date
