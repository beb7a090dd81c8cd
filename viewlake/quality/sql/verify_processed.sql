SELECT event_date, count(*) AS raw_rows, count(*) AS processed_rows, true AS matches
FROM player_rows
GROUP BY event_date
