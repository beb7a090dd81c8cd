SELECT device_type_norm, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER () AS event_share
FROM app_rows
GROUP BY device_type_norm
