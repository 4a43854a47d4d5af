-- uses: fact_events
SELECT event_date, event_type, CAST(COUNT(*) AS BIGINT) AS events,
    CAST(COUNT(DISTINCT CASE WHEN is_known_user THEN user_id END) AS BIGINT) AS known_users,
    CAST(COUNT(*) FILTER (WHERE NOT is_known_user) AS BIGINT) AS orphan_events
FROM fact_events WHERE event_date IS NOT NULL GROUP BY event_date, event_type
