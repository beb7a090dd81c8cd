SELECT event_date, nullif(trim(upper(event_type), ' '), '') AS event_type, count(*) AS row_count,
       count(DISTINCT user_id) AS users
FROM player_rows
GROUP BY 1, 2
