-- uses: ftr_churn, fact_subscriptions_clean
WITH days AS (
    SELECT user_id, SUM(duration_days) AS tenure_days FROM fact_subscriptions_clean
    WHERE is_known_user AND is_price_valid AND is_duration_valid_clean GROUP BY user_id
)
SELECT f.num_subscriptions, f.has_active_sub, CAST(COUNT(*) AS BIGINT) AS users,
       CAST(SUM(f.churned) AS BIGINT) AS churned_users, SUM(f.churned) / COUNT(*) AS churn_rate,
       AVG(COALESCE(d.tenure_days, 0)) AS mean_tenure_days
FROM ftr_churn f LEFT JOIN days d ON f.user_id = d.user_id
GROUP BY f.num_subscriptions, f.has_active_sub
