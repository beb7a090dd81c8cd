WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, payload ->> 'device_id' AS device_id
    FROM player_rows
    WHERE user_id IS NOT NULL AND json_type(payload, '$.device_id') = 'VARCHAR' AND (payload ->> 'device_id') <> ''
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM uses a JOIN uses b USING (device_id)
), reachable(user_id, relative) AS (
    SELECT one, other FROM links
    UNION
    SELECT user_id, other FROM reachable JOIN links ON relative = one
)
SELECT user_id, min(relative) AS household_id, count(*) AS household_users FROM reachable GROUP BY user_id
