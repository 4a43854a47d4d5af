-- uses: stg_users, stg_subscriptions, stg_events, stg_surveys, stg_experiment_assignments, dim_users, fact_events, fact_subscriptions_clean, fact_survey_responses, fact_experiment_assignments, user_events_agg, user_subscription_agg, user_survey_agg, user_experiment_agg, user_churn_label, ftr_churn
SELECT 'transform' AS layer, 'stg_users' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM stg_users
UNION ALL SELECT 'transform', 'stg_subscriptions', COUNT(*) FROM stg_subscriptions
UNION ALL SELECT 'transform', 'stg_events', COUNT(*) FROM stg_events
UNION ALL SELECT 'transform', 'stg_surveys', COUNT(*) FROM stg_surveys
UNION ALL SELECT 'transform', 'stg_experiment_assignments', COUNT(*) FROM stg_experiment_assignments
UNION ALL SELECT 'analytics', 'dim_users', COUNT(*) FROM dim_users
UNION ALL SELECT 'analytics', 'fact_events', COUNT(*) FROM fact_events
UNION ALL SELECT 'analytics', 'fact_subscriptions_clean', COUNT(*) FROM fact_subscriptions_clean
UNION ALL SELECT 'analytics', 'fact_survey_responses', COUNT(*) FROM fact_survey_responses
UNION ALL SELECT 'analytics', 'fact_experiment_assignments', COUNT(*) FROM fact_experiment_assignments
UNION ALL SELECT 'analytics', 'user_events_agg', COUNT(*) FROM user_events_agg
UNION ALL SELECT 'analytics', 'user_subscription_agg', COUNT(*) FROM user_subscription_agg
UNION ALL SELECT 'analytics', 'user_survey_agg', COUNT(*) FROM user_survey_agg
UNION ALL SELECT 'analytics', 'user_experiment_agg', COUNT(*) FROM user_experiment_agg
UNION ALL SELECT 'analytics', 'user_churn_label', COUNT(*) FROM user_churn_label
UNION ALL SELECT 'analytics', 'ftr_churn', COUNT(*) FROM ftr_churn
