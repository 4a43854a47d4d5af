-- uses: experiment_outcomes
SELECT metric,
    MAX(CASE WHEN arm = 'control' THEN users END) AS c_users,
    MAX(CASE WHEN arm = 'control' THEN mean END) AS c_mean,
    MAX(CASE WHEN arm = 'control' THEN variance END) AS c_variance,
    MAX(CASE WHEN arm = 'treatment' THEN users END) AS t_users,
    MAX(CASE WHEN arm = 'treatment' THEN mean END) AS t_mean,
    MAX(CASE WHEN arm = 'treatment' THEN variance END) AS t_variance,
    metric IN ('churned', 'has_active_sub') AS is_proportion
FROM experiment_outcomes GROUP BY metric
