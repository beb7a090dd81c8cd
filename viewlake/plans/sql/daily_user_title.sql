SELECT event_date, user_id, title_id, count(*) AS event_count,
       count(*) FILTER (event_type = 'complete') AS complete_events,
       max(time) AS last_event_ts, max(device_type_norm) AS last_device_type_norm
FROM app_rows
GROUP BY ALL
