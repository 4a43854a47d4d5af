-- uses: model_inputs, stratified_split
WITH train AS (
    SELECT m.* FROM model_inputs m JOIN stratified_split s ON m.user_id = s.user_id WHERE NOT s.is_test
), cats AS (
    SELECT DISTINCT c.ord, c.col, c.value FROM train,
        LATERAL (VALUES (1, 'country', country), (2, 'age_bucket', age_bucket), (3, 'gender', gender),
                        (4, 'plan_type', plan_type), (5, 'experiment_variant', experiment_variant)) AS c(ord, col, value)
    WHERE c.value IS NOT NULL
), cat_features AS (
    SELECT col, value, col || '_' || value AS feature,
           CAST(ROW_NUMBER() OVER (ORDER BY ord, value) - 1 AS INTEGER) AS position
    FROM cats
), n_cat AS (SELECT COUNT(*) AS k FROM cat_features),
numerics AS (
    SELECT * FROM (VALUES (0, 'age'), (1, 'age_missing'), (2, 'total_events'), (3, 'active_days'),
        (4, 'engagement_events'), (5, 'events_last_30d'), (6, 'events_last_7d'), (7, 'num_subscriptions'),
        (8, 'total_revenue'), (9, 'has_active_sub'), (10, 'num_surveys'), (11, 'no_survey_flag'),
        (12, 'avg_nps_score'), (13, 'avg_csat_0_to_10'), (14, 'pct_promoter'), (15, 'pct_detractor'),
        (16, 'pct_with_meaningful_comment'), (17, 'is_treatment'), (18, 'days_since_last_event')) AS t(i, feature)
), long_numeric AS (
    UNPIVOT (SELECT user_id, age, CAST(age_missing AS DOUBLE) AS age_missing, total_events, active_days,
        engagement_events, events_last_30d, events_last_7d, num_subscriptions, total_revenue, has_active_sub,
        num_surveys, no_survey_flag, avg_nps_score, avg_csat_0_to_10, pct_promoter, pct_detractor,
        pct_with_meaningful_comment, is_treatment, days_since_last_event FROM model_inputs)
    ON COLUMNS(* EXCLUDE (user_id)) INTO NAME feature VALUE value
)
SELECT m.user_id, f.feature, f.position,
    CASE WHEN (f.col = 'country' AND m.country = f.value) OR (f.col = 'age_bucket' AND m.age_bucket = f.value)
           OR (f.col = 'gender' AND m.gender = f.value) OR (f.col = 'plan_type' AND m.plan_type = f.value)
           OR (f.col = 'experiment_variant' AND m.experiment_variant = f.value) THEN 1.0 ELSE 0.0 END AS value
FROM model_inputs m, cat_features f
UNION ALL
SELECT l.user_id, l.feature, CAST(n_cat.k + nm.i AS INTEGER), l.value
FROM long_numeric l JOIN numerics nm ON l.feature = nm.feature, n_cat
