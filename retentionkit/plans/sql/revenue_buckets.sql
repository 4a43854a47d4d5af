-- uses: ftr_churn
SELECT CASE WHEN total_revenue = 0 THEN '0' WHEN total_revenue <= 10 THEN '0-10' WHEN total_revenue <= 30 THEN '10-30'
            WHEN total_revenue <= 60 THEN '30-60' WHEN total_revenue <= 100 THEN '60-100' ELSE '100+' END AS band,
       CAST(COUNT(*) AS BIGINT) AS users, CAST(SUM(total_revenue) AS DECIMAL(32,2)) AS revenue,
       CAST(SUM(churned) AS BIGINT) AS churned_users, SUM(churned) / COUNT(*) AS churn_rate
FROM ftr_churn GROUP BY 1
