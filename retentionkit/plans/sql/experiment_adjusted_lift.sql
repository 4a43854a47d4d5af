-- uses: fact_events, stg_experiment_assignments
WITH assigned AS (
    SELECT * FROM stg_experiment_assignments
    WHERE is_known_user AND variant IN ('control', 'treatment') AND experiment_name IS NOT NULL
      AND assignment_date <= DATE '2024-12-02'
), counted AS (
    SELECT a.experiment_name, a.variant,
           count(e.event_id) FILTER (WHERE e.event_date >= a.assignment_date) AS y,
           count(e.event_id) FILTER (WHERE e.event_date < a.assignment_date) AS x
    FROM assigned a
    LEFT JOIN fact_events e ON e.user_id = a.user_id AND e.is_engagement_event = 1
        AND e.event_date BETWEEN a.assignment_date - 30 AND a.assignment_date + 29
    GROUP BY a.exp_assignment_id, a.user_id, a.experiment_name, a.variant
), slopes AS (
    SELECT experiment_name, CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) ELSE 0 END AS t
    FROM counted GROUP BY experiment_name
), arms AS (
    SELECT experiment_name, variant, count(*) AS n, avg(y) AS my, avg(y - t * x) AS mz,
           CASE WHEN count(*) > 1 THEN var_samp(y - t * x) END AS vz
    FROM counted JOIN slopes USING (experiment_name) GROUP BY experiment_name, variant
)
SELECT s.experiment_name, coalesce(c.n, 0) AS control_users, coalesce(t.n, 0) AS treatment_users,
       t.my - c.my AS lift, t.mz - c.mz AS adjusted_lift, sqrt(t.vz / t.n + c.vz / c.n) AS standard_error,
       coalesce(sqrt(t.vz / t.n + c.vz / c.n) >= 1e-9
                AND abs(t.mz - c.mz) > 1.959964 * sqrt(t.vz / t.n + c.vz / c.n), false) AS significant
FROM slopes s
LEFT JOIN arms c ON c.experiment_name = s.experiment_name AND c.variant = 'control'
LEFT JOIN arms t ON t.experiment_name = s.experiment_name AND t.variant = 'treatment'
