-- uses: dim_users, user_events_agg, user_subscription_agg, user_survey_agg, user_experiment_agg, user_churn_label
SELECT
    u.user_id, u.signup_date, u.signup_month, u.country, u.age, u.age_bucket, u.gender, u.plan_type,
    COALESCE(e.total_events, 0) AS total_events,
    COALESCE(e.active_days, 0) AS active_days,
    COALESCE(e.engagement_events, 0) AS engagement_events,
    e.first_event_date, e.last_event_date,
    COALESCE(e.events_last_30d, 0) AS events_last_30d,
    COALESCE(e.events_last_7d, 0) AS events_last_7d,
    COALESCE(s.num_subscriptions, 0) AS num_subscriptions,
    CAST(COALESCE(s.total_revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
    s.last_sub_start, s.last_sub_end,
    COALESCE(s.has_active_sub, 0) AS has_active_sub,
    COALESCE(r.num_surveys, 0) AS num_surveys,
    CASE WHEN COALESCE(r.num_surveys, 0) = 0 THEN 1 ELSE 0 END AS no_survey_flag,
    r.avg_nps_score, r.avg_csat_0_to_10,
    COALESCE(r.pct_promoter, 0) AS pct_promoter,
    COALESCE(r.pct_detractor, 0) AS pct_detractor,
    COALESCE(r.pct_with_meaningful_comment, 0) AS pct_with_meaningful_comment,
    r.last_survey_date,
    COALESCE(x.variant, 'no_experiment') AS experiment_variant,
    COALESCE(x.is_treatment, 0) AS is_treatment,
    l.last_event_date AS label_last_event_date,
    l.last_sub_end AS label_last_sub_end,
    l.days_since_last_event,
    l.churned_as_of_ref_date AS churned
FROM dim_users u
LEFT JOIN user_events_agg e ON u.user_id = e.user_id
LEFT JOIN user_subscription_agg s ON u.user_id = s.user_id
LEFT JOIN user_survey_agg r ON u.user_id = r.user_id
LEFT JOIN user_experiment_agg x ON u.user_id = x.user_id AND x.experiment_name = 'onboarding_v2'
LEFT JOIN user_churn_label l ON u.user_id = l.user_id
