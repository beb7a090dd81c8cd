SELECT event_date, title_id, CAST(sum(ends_at - starts_at) AS BIGINT) AS watch_seconds, count(*) AS spans,
       count(DISTINCT user_id) AS viewers
FROM play_spans
GROUP BY event_date, title_id
