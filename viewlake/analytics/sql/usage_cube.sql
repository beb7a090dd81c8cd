SELECT CAST(grouping(event_date, country, device_type_norm) AS INTEGER) AS rolled_up,
       event_date, country, device_type_norm, count(*) AS events, count(DISTINCT user_id) AS users
FROM app_rows
GROUP BY CUBE (event_date, country, device_type_norm)
HAVING count(*) > 0
