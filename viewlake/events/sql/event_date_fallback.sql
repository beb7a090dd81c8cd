SELECT coalesce(event_date, ingest_date) AS event_date, count(*) AS events, count(*) - count(time) AS dated_by_ingest
FROM app_rows
GROUP BY 1
