-- uses: dim_users, fact_events, fact_subscriptions_clean, fact_survey_responses, fact_experiment_assignments
SELECT 'dim_users' AS table_name, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS distinct_users FROM dim_users
UNION ALL SELECT 'fact_events', COUNT(DISTINCT user_id) FROM fact_events
UNION ALL SELECT 'fact_subscriptions_clean', COUNT(DISTINCT user_id) FROM fact_subscriptions_clean
UNION ALL SELECT 'fact_survey_responses', COUNT(DISTINCT user_id) FROM fact_survey_responses
UNION ALL SELECT 'fact_experiment_assignments', COUNT(DISTINCT user_id) FROM fact_experiment_assignments
