SELECT user_id, profile_id, title_id, event_type, event_ts, device_type, country, event_date
FROM player_rows
WHERE event_date = DATE '2026-01-27'
