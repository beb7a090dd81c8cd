SELECT event_id, event_type, strftime(time, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_timestamp, user_id, profile_id,
       title_id, device_type, country, partition_key, position_seconds, duration_seconds, search_query
FROM app_rows
