SELECT CAST(year(arrival) AS INTEGER) AS ingest_year, CAST(month(arrival) AS INTEGER) AS ingest_month,
       CAST(day(arrival) AS INTEGER) AS ingest_day, CAST(hour(arrival) AS INTEGER) AS ingest_hour,
       regexp_replace(data, '[\r\n]', ' ', 'g') AS line_text
FROM log_rows
