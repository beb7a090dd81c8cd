SELECT event_date, count(*) AS rows_before,
       CASE WHEN event_date BETWEEN DATE '2026-01-12' AND DATE '2026-01-18'
            THEN count(DISTINCT (user_id, profile_id, title_id, event_type, event_ts, device_type, country,
                                 playback_position_sec, total_duration_sec, raw_payload))
            ELSE count(*) END AS rows_after
FROM player_rows
GROUP BY event_date
