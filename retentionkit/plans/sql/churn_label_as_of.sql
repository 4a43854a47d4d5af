-- uses: dim_users, fact_events, fact_subscriptions_clean
WITH ev AS (
    SELECT user_id, MAX(event_date) AS last_event_date
    FROM fact_events WHERE is_known_user GROUP BY user_id
), sb AS (
    SELECT user_id, MAX(end_date) AS last_sub_end
    FROM fact_subscriptions_clean
    WHERE is_known_user AND is_price_valid AND is_duration_valid_clean GROUP BY user_id
)
SELECT u.user_id, DATE '2024-06-30' AS ref_date, ev.last_event_date, sb.last_sub_end,
    CAST(CASE WHEN ev.last_event_date IS NULL THEN NULL
              ELSE GREATEST(DATE_DIFF('day', ev.last_event_date, DATE '2024-06-30'), 0) END AS INTEGER)
        AS days_since_last_event,
    CASE WHEN sb.last_sub_end < DATE '2024-05-16' OR ev.last_event_date < DATE '2024-05-16' THEN 1 ELSE 0 END
        AS churned_as_of_ref_date
FROM dim_users u LEFT JOIN ev ON u.user_id = ev.user_id LEFT JOIN sb ON u.user_id = sb.user_id
