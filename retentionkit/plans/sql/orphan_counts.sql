-- uses: dim_users, fact_events, fact_subscriptions_clean, fact_survey_responses, fact_experiment_assignments
SELECT 'fact_events' AS table_name, CAST(COUNT(*) AS BIGINT) AS orphan_rows
FROM fact_events f LEFT JOIN dim_users u ON f.user_id = u.user_id WHERE u.user_id IS NULL
UNION ALL SELECT 'fact_subscriptions_clean', COUNT(*)
FROM fact_subscriptions_clean f LEFT JOIN dim_users u ON f.user_id = u.user_id WHERE u.user_id IS NULL
UNION ALL SELECT 'fact_survey_responses', COUNT(*)
FROM fact_survey_responses f LEFT JOIN dim_users u ON f.user_id = u.user_id WHERE u.user_id IS NULL
UNION ALL SELECT 'fact_experiment_assignments', COUNT(*)
FROM fact_experiment_assignments f LEFT JOIN dim_users u ON f.user_id = u.user_id WHERE u.user_id IS NULL
