-- uses: fact_events
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
), seen AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', event_date) AS DATE) AS month
    FROM fact_events
    WHERE is_known_user AND event_date IS NOT NULL
), firsts AS (
    SELECT user_id, min(month) AS first_month FROM seen GROUP BY user_id
)
SELECT m.month,
       count(now.user_id) AS active_users,
       count(now.user_id) FILTER (WHERE f.first_month = m.month) AS new_users,
       count(now.user_id) FILTER (WHERE past.user_id IS NOT NULL) AS retained_users,
       count(now.user_id) FILTER (WHERE past.user_id IS NULL AND f.first_month < m.month) AS returned_users,
       count(past.user_id) FILTER (WHERE now.user_id IS NULL) AS lapsed_users
FROM months m
CROSS JOIN firsts f
LEFT JOIN seen now ON now.user_id = f.user_id AND now.month = m.month
LEFT JOIN seen past ON past.user_id = f.user_id AND past.month = m.month - INTERVAL 1 MONTH
GROUP BY m.month
