-- uses: ftr_churn
WITH banded AS (
    SELECT 'recency' AS dimension,
        CASE WHEN days_since_last_event IS NULL THEN 'no events' WHEN days_since_last_event <= 7 THEN '0-7'
             WHEN days_since_last_event <= 30 THEN '8-30' WHEN days_since_last_event <= 45 THEN '31-45'
             WHEN days_since_last_event <= 90 THEN '46-90' WHEN days_since_last_event <= 180 THEN '91-180'
             ELSE '181+' END AS band, churned
    FROM ftr_churn
    UNION ALL
    SELECT 'activity',
        CASE WHEN total_events <= 0 THEN '0' WHEN total_events <= 9 THEN '1-9' WHEN total_events <= 49 THEN '10-49'
             WHEN total_events <= 99 THEN '50-99' ELSE '100+' END, churned
    FROM ftr_churn
)
SELECT dimension, band, CAST(COUNT(*) AS BIGINT) AS users, CAST(SUM(churned) AS BIGINT) AS churned_users,
       SUM(churned) / COUNT(*) AS churn_rate
FROM banded GROUP BY dimension, band
