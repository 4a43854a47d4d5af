-- uses: ftr_churn
SELECT churned, CAST(COUNT(*) AS BIGINT) AS users,
       CAST(COUNT(*) FILTER (WHERE num_surveys > 0) AS BIGINT) AS respondents,
       COUNT(*) FILTER (WHERE num_surveys > 0) / COUNT(*) AS response_rate,
       AVG(avg_nps_score) AS mean_nps, AVG(avg_csat_0_to_10) AS mean_csat_0_to_10,
       AVG(pct_promoter) FILTER (WHERE num_surveys > 0) AS promoter_share,
       AVG(pct_detractor) FILTER (WHERE num_surveys > 0) AS detractor_share
FROM ftr_churn GROUP BY churned
