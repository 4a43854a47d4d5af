-- uses: ftr_churn
SELECT plan_type,
    CAST(COUNT(*) AS BIGINT) AS users,
    CAST(SUM(churned) AS BIGINT) AS churned_users,
    SUM(churned) / COUNT(*) AS churn_rate
FROM ftr_churn
GROUP BY plan_type
