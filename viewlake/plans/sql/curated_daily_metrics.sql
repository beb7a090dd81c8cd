SELECT event_date, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (kind = 'play') AS plays,
       count(DISTINCT event_id) FILTER (kind = 'complete') AS completes,
       count(DISTINCT event_id) FILTER (kind = 'search') AS searches,
       count(DISTINCT user_id) AS users, count(DISTINCT title_id) AS titles
FROM app_rows
GROUP BY event_date
