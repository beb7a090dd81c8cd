SELECT date_trunc('hour', arrival) AS arrival_hour, shard_id, count(*) AS records,
       CAST(sum(strlen(data)) AS BIGINT) AS data_bytes
FROM log_rows
GROUP BY ALL
