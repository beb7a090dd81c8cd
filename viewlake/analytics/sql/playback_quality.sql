WITH parsed AS (
    SELECT country, trim(lower(device_type), ' ') AS device_type_norm,
           try_cast(regexp_extract(payload ->> 'bitrate_kbps', '^[+-]?\d+$') AS DOUBLE) AS bitrate,
           [error ->> '$' FOR error IN json_extract(payload, '$.errors[*]') IF json_type(error) = 'VARCHAR'] AS errors
    FROM player_rows
    WHERE payload IS NOT NULL
), summed AS (
    SELECT country, device_type_norm, count(*) AS payloads, avg(bitrate) AS mean_bitrate_kbps,
           count(*) FILTER (len(errors) > 0) AS error_events, flatten(list(errors)) AS errors
    FROM parsed
    GROUP BY country, device_type_norm
)
SELECT * EXCLUDE (errors),
       (SELECT error FROM unnest(errors) AS e(error) GROUP BY error ORDER BY count(*) DESC, error LIMIT 1) AS top_error
FROM summed
