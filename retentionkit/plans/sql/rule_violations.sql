-- uses: fact_subscriptions_clean
SELECT CAST(COUNT(*) FILTER (WHERE duration_days < 0) AS BIGINT) AS negative_duration
FROM fact_subscriptions_clean
