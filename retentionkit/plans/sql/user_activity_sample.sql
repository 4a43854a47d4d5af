-- uses: dim_users, fact_events, fact_subscriptions_clean, fact_survey_responses, fact_experiment_assignments
SELECT u.user_id, u.plan_type, u.acquisition_channel, e.event_date, e.event_type,
       s.start_date, s.end_date, r.response_date, a.experiment_name, a.variant
FROM dim_users u
LEFT JOIN fact_events e ON u.user_id = e.user_id
LEFT JOIN fact_subscriptions_clean s ON u.user_id = s.user_id
LEFT JOIN fact_survey_responses r ON u.user_id = r.user_id
LEFT JOIN fact_experiment_assignments a ON u.user_id = a.user_id
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST,
         6 NULLS FIRST, 7 NULLS FIRST, 8 NULLS FIRST, 9 NULLS FIRST, 10 NULLS FIRST
LIMIT 50
