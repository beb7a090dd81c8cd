WITH charts AS (
    SELECT event_date, country, title_id, count(*) AS views,
           CAST(row_number() OVER (PARTITION BY event_date, country ORDER BY count(*) DESC, title_id) AS INTEGER)
               AS place
    FROM player_rows
    WHERE event_type = 'PLAY_START' AND event_date IS NOT NULL AND country IS NOT NULL AND title_id IS NOT NULL
    GROUP BY event_date, country, title_id
)
SELECT today.event_date, today.country, today.place AS chart_rank, today.title_id, today.views,
       yesterday.place AS previous_rank
FROM charts today
LEFT JOIN charts yesterday
    ON yesterday.event_date = today.event_date - 1 AND yesterday.country = today.country
   AND yesterday.title_id = today.title_id
WHERE today.place <= 10
