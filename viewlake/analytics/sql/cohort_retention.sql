WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS monday
    FROM app_rows
    WHERE user_id IS NOT NULL AND abs(event_date - ingest_date) <= 7
), members AS (
    SELECT user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_users
    FROM active
    GROUP BY user_id
)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN members USING (user_id)
GROUP BY cohort_week, monday, cohort_users
