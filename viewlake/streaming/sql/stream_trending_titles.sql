WITH windowed AS (
    SELECT make_timestamp((CAST(floor(event_ts / 900) AS BIGINT) - unnest(range(4))) * 900000000) AS window_start,
           title_id
    FROM player_rows
    WHERE event_type = 'PLAY_START' AND title_id IS NOT NULL AND time IS NOT NULL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, title_id) AS INTEGER) AS trend_rank,
       title_id, count(*) AS views
FROM windowed
GROUP BY window_start, title_id
QUALIFY trend_rank <= 5
