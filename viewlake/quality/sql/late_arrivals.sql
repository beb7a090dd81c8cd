SELECT event_date, count(*) AS events,
       count(*) FILTER (ingest_date < event_date) AS landed_early,
       count(*) FILTER (ingest_date = event_date) AS landed_same_day,
       count(*) FILTER (ingest_date = event_date + 1) AS landed_next_day,
       count(*) FILTER (ingest_date > event_date + 1) AS landed_later,
       CAST(max(ingest_date) - event_date AS INTEGER) AS max_delay_days
FROM player_rows
WHERE event_date IS NOT NULL
GROUP BY event_date
