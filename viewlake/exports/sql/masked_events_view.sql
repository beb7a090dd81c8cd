SELECT sha256('demo-salt:' || user_id) AS user_hash, event_date, event_type, title_id, device_type,
       trim(upper(country), ' ') AS country
FROM app_rows
WHERE trim(upper(country), ' ') IN ('DE', 'UK')
