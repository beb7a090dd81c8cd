SELECT event_date, count(*) AS total_events FROM player_rows GROUP BY event_date ORDER BY event_date NULLS LAST
