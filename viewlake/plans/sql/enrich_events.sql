SELECT event_id, user_id, profile_id, title_id, event_type, device_type, country, time AS event_timestamp, event_date,
       CAST(event_type IS NOT DISTINCT FROM 'complete' AS INTEGER) AS is_completed, device_type_norm
FROM app_rows
