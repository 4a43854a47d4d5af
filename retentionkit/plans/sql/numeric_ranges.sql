-- uses: fact_subscriptions_clean, ftr_churn
SELECT 'duration_days' AS metric, CAST(MIN(duration_days) AS DOUBLE) AS min_value,
       CAST(MAX(duration_days) AS DOUBLE) AS max_value FROM fact_subscriptions_clean
UNION ALL SELECT 'price_usd', CAST(MIN(price_usd) AS DOUBLE), CAST(MAX(price_usd) AS DOUBLE)
FROM fact_subscriptions_clean
UNION ALL SELECT 'days_since_last_event', CAST(MIN(days_since_last_event) AS DOUBLE),
       CAST(MAX(days_since_last_event) AS DOUBLE) FROM ftr_churn
