-- uses: fact_events, dim_users
SELECT e.user_id,
    CAST(COUNT(*) AS BIGINT) AS total_events,
    CAST(COUNT(DISTINCT e.event_date) AS BIGINT) AS active_days,
    CAST(SUM(CASE WHEN e.is_engagement_event = 1 THEN 1 ELSE 0 END) AS BIGINT) AS engagement_events,
    MIN(e.event_date) AS first_event_date,
    MAX(e.event_date) AS last_event_date,
    CAST(SUM(CASE WHEN e.event_date >= DATE '2024-12-01' THEN 1 ELSE 0 END) AS BIGINT) AS events_last_30d,
    CAST(SUM(CASE WHEN e.event_date >= DATE '2024-12-24' THEN 1 ELSE 0 END) AS BIGINT) AS events_last_7d
FROM fact_events e JOIN dim_users u ON e.user_id = u.user_id
WHERE e.is_known_user AND (e.event_date IS NULL OR e.event_date <= DATE '2024-12-31')
GROUP BY e.user_id
