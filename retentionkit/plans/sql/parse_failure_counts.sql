-- uses:
WITH checks AS (
    SELECT 'users_raw' AS feed, 'signup_date' AS "column", signup_date AS raw,
        COALESCE(TRY_STRPTIME(TRIM(signup_date, ' '), '%Y-%m-%d'), TRY_STRPTIME(TRIM(signup_date, ' '), '%d-%m-%Y'),
                 TRY_STRPTIME(TRIM(signup_date, ' '), '%m/%d/%Y'), TRY_STRPTIME(TRIM(signup_date, ' '), '%b %d %Y'))::VARCHAR AS cleaned
    FROM users_raw
    UNION ALL SELECT 'users_raw', 'age', age,
        CASE WHEN TRY_CAST(TRIM(age, ' ') AS DECIMAL(38,0)) BETWEEN 16 AND 100 THEN 'ok' END FROM users_raw
    UNION ALL SELECT 'users_raw', 'plan_type', plan_type,
        CASE WHEN LOWER(TRIM(plan_type, ' ')) LIKE '%free%' OR LOWER(TRIM(plan_type, ' ')) LIKE '%basic%'
                  OR LOWER(TRIM(plan_type, ' ')) LIKE '%premium%' THEN 'ok' END FROM users_raw
    UNION ALL SELECT 'subscriptions_raw', 'start_date', start_date,
        TRY_STRPTIME(TRIM(start_date, ' '), '%Y-%m-%d')::VARCHAR FROM subscriptions_raw
    UNION ALL SELECT 'subscriptions_raw', 'end_date', end_date,
        TRY_STRPTIME(TRIM(end_date, ' '), '%Y-%m-%d')::VARCHAR FROM subscriptions_raw
    UNION ALL SELECT 'subscriptions_raw', 'billing_period', billing_period,
        CASE WHEN LOWER(TRIM(billing_period, ' ')) IN ('monthly','mth','mo','annual','yr','yearly') THEN 'ok' END
    FROM subscriptions_raw
    UNION ALL SELECT 'subscriptions_raw', 'price_usd', price_usd,
        CASE WHEN TRY_CAST(TRIM(price_usd, ' ') AS DECIMAL(38,0)) BETWEEN 0 AND 50 THEN 'ok' END FROM subscriptions_raw
    UNION ALL SELECT 'subscriptions_raw', 'is_active', is_active,
        CASE WHEN UPPER(TRIM(is_active, ' ')) IN ('TRUE','1','T','FALSE','0','F') THEN 'ok' END FROM subscriptions_raw
    UNION ALL SELECT 'events_raw', 'event_time', event_time,
        CASE WHEN REGEXP_FULL_MATCH(TRIM(event_time, ' '), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
             THEN TRY_CAST(TRIM(event_time, ' ') AS TIMESTAMP)::VARCHAR END FROM events_raw
    UNION ALL SELECT 'events_raw', 'event_type', event_type,
        CASE WHEN LOWER(TRIM(event_type, ' ')) IN ('app_open','ap_open','open','appopen','complete_session','complete',
             'finish_session','view_paywall','view_pay','paywall_view','start_trial','cancel') THEN 'ok' END FROM events_raw
    UNION ALL SELECT 'events_raw', 'device_type', device_type,
        CASE WHEN LOWER(TRIM(device_type, ' ')) IN ('ios','android','web','windows phone','playstation') THEN 'ok' END
    FROM events_raw
    UNION ALL SELECT 'events_raw', 'platform', platform,
        CASE WHEN LOWER(TRIM(platform, ' ')) IN ('ios','android','web','playstation') THEN 'ok' END FROM events_raw
    UNION ALL SELECT 'survey_responses_raw', 'response_date', response_date,
        COALESCE(TRY_STRPTIME(TRIM(response_date, ' '), '%d-%m-%Y'), TRY_STRPTIME(TRIM(response_date, ' '), '%Y-%m-%d'))::VARCHAR
    FROM survey_responses_raw
    UNION ALL SELECT 'survey_responses_raw', 'nps_score', nps_score,
        CASE WHEN TRY_CAST(TRIM(nps_score, ' ') AS DECIMAL(38,0)) BETWEEN 0 AND 10 THEN 'ok' END FROM survey_responses_raw
    UNION ALL SELECT 'survey_responses_raw', 'csat_score', csat_score,
        CASE WHEN TRY_CAST(TRIM(csat_score, ' ') AS DECIMAL(38,0)) BETWEEN 1 AND 5 THEN 'ok' END FROM survey_responses_raw
    UNION ALL SELECT 'survey_responses_raw', 'ease_of_use', ease_of_use,
        CASE WHEN LOWER(TRIM(ease_of_use, ' ')) IN ('very_easy','vry_easy','easy','neutral','hard','very_difficult') THEN 'ok' END
    FROM survey_responses_raw
    UNION ALL SELECT 'experiment_assignments_raw', 'assignment_date', assignment_date,
        COALESCE(TRY_STRPTIME(TRIM(assignment_date, ' '), '%m/%d/%Y'), TRY_STRPTIME(TRIM(assignment_date, ' '), '%Y-%m-%d'))::VARCHAR
    FROM experiment_assignments_raw
    UNION ALL SELECT 'experiment_assignments_raw', 'variant', variant,
        CASE WHEN LOWER(TRIM(variant, ' ')) IN ('control','cntrl','cotnrol','treatment','treatmentt') THEN 'ok' END
    FROM experiment_assignments_raw
)
SELECT feed, "column",
    CAST(COUNT(*) FILTER (WHERE raw IS NOT NULL AND TRIM(raw, ' ') <> '') AS BIGINT) AS present,
    CAST(COUNT(*) FILTER (WHERE raw IS NOT NULL AND TRIM(raw, ' ') <> '' AND cleaned IS NULL) AS BIGINT) AS rejected,
    CASE WHEN COUNT(*) FILTER (WHERE raw IS NOT NULL AND TRIM(raw, ' ') <> '') > 0 THEN
        COUNT(*) FILTER (WHERE raw IS NOT NULL AND TRIM(raw, ' ') <> '' AND cleaned IS NULL)
        / COUNT(*) FILTER (WHERE raw IS NOT NULL AND TRIM(raw, ' ') <> '') END AS rejected_share
FROM checks GROUP BY feed, "column"
