-- uses: ftr_churn
SELECT CAST(COUNT(*) AS BIGINT) AS users, CAST(COALESCE(SUM(churned), 0) AS BIGINT) AS churned_users,
       CASE WHEN COUNT(*) > 0 THEN SUM(churned) / COUNT(*) END AS churn_rate,
       CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(32,2)) AS revenue,
       CAST(COUNT(*) FILTER (WHERE has_active_sub = 1) AS BIGINT) AS active_subscribers,
       CAST(COUNT(*) FILTER (WHERE num_surveys > 0) AS BIGINT) AS respondents
FROM ftr_churn
