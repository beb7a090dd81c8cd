SELECT user_id, profile_id, title_id, event_type, event_ts, event_date,
       try_cast(regexp_extract(payload ->> 'bitrate_kbps', '^[+-]?\d+$') AS INTEGER) AS bitrate_kbps,
       CASE WHEN json_type(payload, '$.errors') = 'ARRAY' THEN coalesce(array_to_string(
           [error ->> '$' FOR error IN json_extract(payload, '$.errors[*]') IF json_type(error) = 'VARCHAR'], ','
       ), '') END AS errors
FROM player_rows
