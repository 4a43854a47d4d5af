-- uses: dim_users, fact_events
SELECT CAST(COUNT(*) AS BIGINT) AS violations
FROM fact_events f LEFT JOIN dim_users u ON f.user_id = u.user_id
WHERE f.is_known_user AND u.user_id IS NULL
