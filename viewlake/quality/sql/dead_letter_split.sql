SELECT sequence_number, arrival AS arrival_ts,
       CASE WHEN regexp_full_match(data, '[ \t\r\n]*') THEN 'blank'
            WHEN doc IS NULL THEN 'not_object'
            WHEN (doc ->> 'user_id') IS NULL THEN 'no_user'
            WHEN time IS NULL THEN 'no_time' END AS reason,
       data
FROM log_rows
WHERE reason IS NOT NULL
