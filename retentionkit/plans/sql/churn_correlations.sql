-- uses: ftr_churn
WITH long AS (
    UNPIVOT (SELECT churned,
        CAST(total_events AS DOUBLE) AS total_events, CAST(active_days AS DOUBLE) AS active_days,
        CAST(engagement_events AS DOUBLE) AS engagement_events, CAST(events_last_30d AS DOUBLE) AS events_last_30d,
        CAST(events_last_7d AS DOUBLE) AS events_last_7d, CAST(num_subscriptions AS DOUBLE) AS num_subscriptions,
        CAST(total_revenue AS DOUBLE) AS total_revenue, CAST(has_active_sub AS DOUBLE) AS has_active_sub,
        CAST(num_surveys AS DOUBLE) AS num_surveys, CAST(no_survey_flag AS DOUBLE) AS no_survey_flag,
        CAST(avg_nps_score AS DOUBLE) AS avg_nps_score, CAST(avg_csat_0_to_10 AS DOUBLE) AS avg_csat_0_to_10,
        CAST(pct_promoter AS DOUBLE) AS pct_promoter, CAST(pct_detractor AS DOUBLE) AS pct_detractor,
        CAST(pct_with_meaningful_comment AS DOUBLE) AS pct_with_meaningful_comment,
        CAST(is_treatment AS DOUBLE) AS is_treatment, CAST(age AS DOUBLE) AS age,
        CAST(days_since_last_event AS DOUBLE) AS days_since_last_event
        FROM ftr_churn)
    ON COLUMNS(* EXCLUDE (churned)) INTO NAME feature VALUE x
), names AS (
    SELECT UNNEST(['total_events','active_days','engagement_events','events_last_30d','events_last_7d',
        'num_subscriptions','total_revenue','has_active_sub','num_surveys','no_survey_flag','avg_nps_score',
        'avg_csat_0_to_10','pct_promoter','pct_detractor','pct_with_meaningful_comment','is_treatment','age',
        'days_since_last_event']) AS feature
), stats AS (
    SELECT feature, COUNT(*) AS pairs, COVAR_SAMP(x, CAST(churned AS DOUBLE)) AS c,
           VAR_SAMP(x) AS vx, VAR_SAMP(CAST(churned AS DOUBLE)) AS vy
    FROM long GROUP BY feature
)
SELECT n.feature, CAST(COALESCE(s.pairs, 0) AS BIGINT) AS pairs,
    CASE WHEN s.pairs >= 2 AND s.vx > 0 AND s.vy > 0 THEN s.c / SQRT(s.vx * s.vy) END AS correlation
FROM names n LEFT JOIN stats s ON n.feature = s.feature
