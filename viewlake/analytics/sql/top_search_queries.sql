SELECT country,
       CAST(row_number() OVER (PARTITION BY country ORDER BY count(DISTINCT event_id) DESC, query) AS INTEGER)
           AS query_rank,
       query, count(DISTINCT event_id) AS searches, count(DISTINCT user_id) AS users
FROM (SELECT *, trim(regexp_replace(lower(search_query), '[ \t\r\n]+', ' ', 'g'), ' ') AS query FROM app_rows)
WHERE kind = 'search' AND query <> ''
GROUP BY country, query
QUALIFY query_rank <= 10
