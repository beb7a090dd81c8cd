SELECT title_id, count(*) FILTER (is_start) AS player_starts, count(DISTINCT event_date) AS days_with_starts,
       count(*) FILTER (event_type = 'play') AS app_plays, count(*) FILTER (event_type = 'complete') AS app_completions
FROM (
    SELECT 'title_' || title_id AS title_id, true AS is_start, event_date, event_type
    FROM player_rows
    WHERE event_type = 'PLAY_START'
    UNION ALL
    SELECT title_id, false, NULL, event_type FROM raw_events
)
WHERE title_id IS NOT NULL
GROUP BY title_id
