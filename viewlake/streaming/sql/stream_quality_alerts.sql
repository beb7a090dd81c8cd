SELECT date_trunc('hour', arrival) AS arrival_hour, count(*) AS records, count(*) FILTER (doc IS NULL) AS malformed,
       count(doc) - count(doc ->> 'user_id') AS missing_user, malformed * 20 > records AS alert
FROM log_rows
GROUP BY arrival_hour
