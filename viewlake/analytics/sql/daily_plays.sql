SELECT event_date, count(*) FILTER (from_app) AS app_plays, count(*) FILTER (NOT from_app) AS player_plays,
       count(*) AS plays
FROM (SELECT event_date, kind, true AS from_app FROM app_rows UNION ALL SELECT event_date, kind, false FROM player_rows)
WHERE kind IN ('play', 'play_start')
GROUP BY event_date
