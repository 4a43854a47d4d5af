-- uses: user_churn_label
SELECT user_id, last_event_date, days_since_last_event,
    CASE WHEN last_event_date < DATE '2024-11-16' THEN 1 ELSE 0 END AS inactive
FROM user_churn_label
