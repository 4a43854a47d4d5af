-- uses: ftr_churn
SELECT churned, CAST(COUNT(*) AS BIGINT) AS users FROM ftr_churn GROUP BY churned
