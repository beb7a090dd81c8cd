SELECT event_date, count(*) AS total_events, count(*) FILTER (event_type = 'PLAY_START') AS plays
FROM player_rows
GROUP BY event_date
