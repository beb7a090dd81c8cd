SELECT CAST(arrival AS DATE) AS arrival_date, field_name, count(DISTINCT sequence_number) AS records,
       min(sequence_number) AS first_sequence_number
FROM (SELECT arrival, sequence_number, unnest(json_keys(doc)) AS field_name FROM log_rows)
WHERE field_name NOT IN (
    'event_id', 'event_type', 'event_timestamp', 'event_ts', 'user_id', 'profile_id', 'title_id', 'device_type',
    'country', 'partition_key', 'position_seconds', 'duration_seconds', 'search_query', 'playback_position_sec',
    'total_duration_sec'
)
GROUP BY ALL
