-- uses: ftr_churn
SELECT user_id, CAST(churned AS INTEGER) AS churned,
    COALESCE(country, 'unknown') AS country, age_bucket, gender, COALESCE(plan_type, 'unknown') AS plan_type,
    experiment_variant,
    COALESCE(CAST(age AS DOUBLE), 0.0) AS age,
    CASE WHEN age IS NULL THEN 1 ELSE 0 END AS age_missing,
    CAST(total_events AS DOUBLE) AS total_events, CAST(active_days AS DOUBLE) AS active_days,
    CAST(engagement_events AS DOUBLE) AS engagement_events, CAST(events_last_30d AS DOUBLE) AS events_last_30d,
    CAST(events_last_7d AS DOUBLE) AS events_last_7d, CAST(num_subscriptions AS DOUBLE) AS num_subscriptions,
    CAST(total_revenue AS DOUBLE) AS total_revenue, CAST(has_active_sub AS DOUBLE) AS has_active_sub,
    CAST(num_surveys AS DOUBLE) AS num_surveys, CAST(no_survey_flag AS DOUBLE) AS no_survey_flag,
    COALESCE(CAST(avg_nps_score AS DOUBLE), 0.0) AS avg_nps_score,
    COALESCE(CAST(avg_csat_0_to_10 AS DOUBLE), 0.0) AS avg_csat_0_to_10,
    CAST(pct_promoter AS DOUBLE) AS pct_promoter, CAST(pct_detractor AS DOUBLE) AS pct_detractor,
    CAST(pct_with_meaningful_comment AS DOUBLE) AS pct_with_meaningful_comment,
    CAST(is_treatment AS DOUBLE) AS is_treatment,
    COALESCE(CAST(days_since_last_event AS DOUBLE), 0.0) AS days_since_last_event
FROM ftr_churn
