-- uses: ftr_churn
WITH long AS (
    SELECT 'plan_type' AS dimension, plan_type AS value, churned FROM ftr_churn
    UNION ALL SELECT 'country', country, churned FROM ftr_churn
    UNION ALL SELECT 'age_bucket', age_bucket, churned FROM ftr_churn
    UNION ALL SELECT 'gender', gender, churned FROM ftr_churn
    UNION ALL SELECT 'signup_month', STRFTIME(signup_month, '%Y-%m-%d'), churned FROM ftr_churn
)
SELECT dimension, value, CAST(COUNT(*) AS BIGINT) AS users, CAST(SUM(churned) AS BIGINT) AS churned_users,
       SUM(churned) / COUNT(*) AS churn_rate
FROM long GROUP BY dimension, value
