-- Player starts next to app plays and completions, for every title that either table knows.
WITH starts AS (
    SELECT concat('title_', title_id) AS title_id,
           count(*) AS player_starts,
           count(DISTINCT event_date) AS days_with_starts
    FROM processed_events
    WHERE event_type = 'PLAY_START' AND title_id IS NOT NULL
    GROUP BY ALL
), app AS (
    SELECT title_id,
           count_if(event_type = 'play') AS app_plays,
           count_if(event_type = 'complete') AS app_completions
    FROM raw_events
    WHERE title_id IS NOT NULL
    GROUP BY ALL
)
SELECT title_id,
       coalesce(player_starts, 0) AS player_starts,
       coalesce(days_with_starts, 0) AS days_with_starts,
       coalesce(app_plays, 0) AS app_plays,
       coalesce(app_completions, 0) AS app_completions
FROM starts FULL JOIN app USING (title_id);
