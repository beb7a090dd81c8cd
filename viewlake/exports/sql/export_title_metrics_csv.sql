SELECT event_date, title_id, nullif(title_name, '') AS title_name, nullif(genre, '') AS genre, count(*) AS events,
       count(*) FILTER (kind = 'play_start') AS views, count(DISTINCT user_id) AS users
FROM player_rows LEFT JOIN titles USING (title_id)
WHERE event_date IS NOT NULL AND title_id IS NOT NULL
GROUP BY 1, 2, 3, 4
