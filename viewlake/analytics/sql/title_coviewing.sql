WITH audiences AS (
    SELECT title_id, user_id, count(*) OVER (PARTITION BY title_id) AS size
    FROM (SELECT DISTINCT title_id, user_id FROM app_rows WHERE kind = 'play')
    WHERE title_id IS NOT NULL AND user_id IS NOT NULL
), pairs AS (
    SELECT a.title_id, b.title_id AS other_title_id, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.title_id <> b.title_id
    GROUP BY a.title_id, b.title_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT title_id,
       CAST(row_number() OVER (PARTITION BY title_id ORDER BY similarity DESC, other_title_id) AS INTEGER)
           AS neighbour_rank,
       other_title_id, shared_users, similarity
FROM pairs
QUALIFY neighbour_rank <= 10
