WITH parsed AS (
    SELECT sequence_number, CASE WHEN json_valid(data) THEN data END AS value FROM stream_records
), items AS (
    SELECT sequence_number, generate_subscripts(json_extract(value, '$[*]'), 1) AS item_no, 'array' AS wrapping,
           CAST(unnest(json_extract(value, '$[*]')) AS VARCHAR) AS text
    FROM parsed
    WHERE json_type(value) = 'ARRAY'
    UNION ALL
    SELECT sequence_number, 1, 'string', value ->> '$' FROM parsed WHERE json_type(value) = 'VARCHAR'
)
SELECT sequence_number, CAST(item_no AS INTEGER) AS item_no, wrapping,
       item ->> 'event_id' AS event_id, item ->> 'user_id' AS user_id, item ->> 'event_type' AS event_type
FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS item FROM items)
WHERE json_type(item) = 'OBJECT'
