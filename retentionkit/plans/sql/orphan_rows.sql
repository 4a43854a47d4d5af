-- uses: dim_users, fact_events, fact_subscriptions_clean, fact_survey_responses, fact_experiment_assignments
SELECT 'fact_events' AS fact, f.event_id AS row_id, f.user_id
FROM fact_events f LEFT JOIN dim_users u ON f.user_id = u.user_id WHERE u.user_id IS NULL
UNION ALL SELECT 'fact_subscriptions_clean', f.subscription_id, f.user_id
FROM fact_subscriptions_clean f LEFT JOIN dim_users u ON f.user_id = u.user_id WHERE u.user_id IS NULL
UNION ALL SELECT 'fact_survey_responses', f.response_id, f.user_id
FROM fact_survey_responses f LEFT JOIN dim_users u ON f.user_id = u.user_id WHERE u.user_id IS NULL
UNION ALL SELECT 'fact_experiment_assignments', f.exp_assignment_id, f.user_id
FROM fact_experiment_assignments f LEFT JOIN dim_users u ON f.user_id = u.user_id WHERE u.user_id IS NULL
