SELECT ingest_date, count(*) AS total_rows, count(*) FILTER (event_date IS NULL) AS null_date_rows,
       count(*) FILTER (event_ts IS NULL) AS missing_ts_rows, null_date_rows - missing_ts_rows AS out_of_range_rows,
       null_date_rows / total_rows AS null_date_share
FROM player_rows
GROUP BY ingest_date
