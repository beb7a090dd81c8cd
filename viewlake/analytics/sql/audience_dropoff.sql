WITH furthest AS (
    SELECT title_id, CAST(t.total_duration_sec AS BIGINT) AS seconds,
           CAST(max(playback_position_sec) AS BIGINT) AS reached
    FROM playback_events JOIN titles t USING (title_id)
    WHERE user_id IS NOT NULL AND t.total_duration_sec > 0 AND playback_position_sec BETWEEN 0 AND t.total_duration_sec
    GROUP BY title_id, user_id, t.total_duration_sec
)
SELECT title_id, CAST(tenth AS INTEGER) AS tenth, count(*) FILTER (reached * 10 >= tenth * seconds) AS viewers,
       viewers / count(*) AS viewer_share
FROM (SELECT *, unnest(range(11)) AS tenth FROM furthest)
GROUP BY title_id, tenth
