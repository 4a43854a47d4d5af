-- uses: fact_events
SELECT event_day_of_week, COUNT(*) AS events, SUM(is_engagement_event) AS engagement_events,
       COUNT(DISTINCT user_id) AS active_users, COUNT(DISTINCT (user_id, event_date)) AS user_days
FROM fact_events WHERE is_known_user AND event_date IS NOT NULL GROUP BY event_day_of_week
