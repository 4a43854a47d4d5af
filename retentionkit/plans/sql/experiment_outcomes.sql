-- uses: ftr_churn
WITH arms AS (
    SELECT experiment_variant AS arm, * FROM ftr_churn WHERE experiment_variant IN ('control', 'treatment')
), long AS (
    SELECT arm, 'churned' AS metric, CAST(churned AS DOUBLE) AS value FROM arms
    UNION ALL SELECT arm, 'has_active_sub', CAST(has_active_sub AS DOUBLE) FROM arms
    UNION ALL SELECT arm, 'total_events', CAST(total_events AS DOUBLE) FROM arms
    UNION ALL SELECT arm, 'engagement_events', CAST(engagement_events AS DOUBLE) FROM arms
    UNION ALL SELECT arm, 'total_revenue', CAST(total_revenue AS DOUBLE) FROM arms
    UNION ALL SELECT arm, 'avg_nps_score', CAST(avg_nps_score AS DOUBLE) FROM arms
)
SELECT arm, metric, CAST(COUNT(*) AS BIGINT) AS users, AVG(value) AS mean, VAR_SAMP(value) AS variance
FROM long WHERE value IS NOT NULL GROUP BY arm, metric
