-- uses: experiment_balance, experiment_effects, experiment_significance
WITH b AS (
    SELECT COALESCE(MAX(CASE WHEN attribute = 'arm_size' THEN p_value END) >= 0.05, FALSE)
       AND COALESCE(MAX(CASE WHEN attribute <> 'arm_size' THEN ABS(statistic) END) < 0.1, TRUE) AS balanced
    FROM experiment_balance
)
SELECT e.metric, e.absolute_lift, e.effect_size, s.p_value, s.significant, e.practical, b.balanced,
    CASE WHEN s.significant AND e.practical THEN 'meaningful' ELSE 'not meaningful' END AS verdict
FROM experiment_effects e JOIN experiment_significance s ON e.metric = s.metric CROSS JOIN b
