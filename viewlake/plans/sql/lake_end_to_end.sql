SELECT CAST(time AS DATE) AS event_date, kind AS event_type, count(*) AS events
FROM log_rows
WHERE doc IS NOT NULL
GROUP BY ALL
