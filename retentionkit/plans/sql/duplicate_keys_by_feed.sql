-- uses:
WITH u AS (SELECT user_id AS id, COUNT(*) AS n, COUNT(DISTINCT users_raw) AS v FROM users_raw GROUP BY user_id),
s AS (SELECT subscription_id AS id, COUNT(*) AS n, COUNT(DISTINCT subscriptions_raw) AS v FROM subscriptions_raw GROUP BY subscription_id),
e AS (SELECT event_id AS id, COUNT(*) AS n, COUNT(DISTINCT events_raw) AS v FROM events_raw GROUP BY event_id),
r AS (SELECT response_id AS id, COUNT(*) AS n, COUNT(DISTINCT survey_responses_raw) AS v FROM survey_responses_raw GROUP BY response_id),
a AS (SELECT exp_assignment_id AS id, COUNT(*) AS n, COUNT(DISTINCT experiment_assignments_raw) AS v FROM experiment_assignments_raw GROUP BY exp_assignment_id),
stacked AS (
    SELECT 'users_raw' AS feed, * FROM u UNION ALL SELECT 'subscriptions_raw', * FROM s
    UNION ALL SELECT 'events_raw', * FROM e UNION ALL SELECT 'survey_responses_raw', * FROM r
    UNION ALL SELECT 'experiment_assignments_raw', * FROM a
)
SELECT feed,
    CAST(SUM(n) AS BIGINT) AS rows,
    CAST(COUNT(*) FILTER (WHERE id IS NOT NULL) AS BIGINT) AS distinct_ids,
    CAST(COUNT(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS BIGINT) AS repeated_ids,
    CAST(SUM(n - v) AS BIGINT) AS duplicate_rows,
    CAST(COUNT(*) FILTER (WHERE id IS NOT NULL AND v > 1) AS BIGINT) AS conflicting_ids
FROM stacked GROUP BY feed
