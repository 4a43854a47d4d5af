-- uses: stg_users, dim_users, stg_events, fact_events, stg_subscriptions, fact_subscriptions_clean, stg_surveys, fact_survey_responses, stg_experiment_assignments, fact_experiment_assignments
SELECT 'stg_users' AS table_name, 'users' AS pair, CAST(COUNT(*) AS BIGINT) AS rows FROM stg_users
UNION ALL SELECT 'dim_users', 'users', COUNT(*) FROM dim_users
UNION ALL SELECT 'stg_events', 'events', COUNT(*) FROM stg_events
UNION ALL SELECT 'fact_events', 'events', COUNT(*) FROM fact_events
UNION ALL SELECT 'stg_subscriptions', 'subscriptions', COUNT(*) FROM stg_subscriptions
UNION ALL SELECT 'fact_subscriptions_clean', 'subscriptions', COUNT(*) FROM fact_subscriptions_clean
UNION ALL SELECT 'stg_surveys', 'surveys', COUNT(*) FROM stg_surveys
UNION ALL SELECT 'fact_survey_responses', 'surveys', COUNT(*) FROM fact_survey_responses
UNION ALL SELECT 'stg_experiment_assignments', 'experiment_assignments', COUNT(*) FROM stg_experiment_assignments
UNION ALL SELECT 'fact_experiment_assignments', 'experiment_assignments', COUNT(*) FROM fact_experiment_assignments
