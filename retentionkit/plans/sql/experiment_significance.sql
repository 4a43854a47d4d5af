-- uses: experiment_arms_side_by_side
WITH w AS (
    SELECT *, t_mean - c_mean AS lift,
        (t_mean * t_users + c_mean * c_users) / (t_users + c_users) AS pooled
    FROM experiment_arms_side_by_side
), se AS (
    SELECT *,
        CASE WHEN is_proportion THEN SQRT(pooled * (1 - pooled) * (1.0 / c_users + 1.0 / t_users))
             ELSE SQRT(t_variance / t_users + c_variance / c_users) END AS test_se,
        CASE WHEN is_proportion THEN SQRT(t_mean * (1 - t_mean) / t_users + c_mean * (1 - c_mean) / c_users)
             ELSE SQRT(t_variance / t_users + c_variance / c_users) END AS ci_se
    FROM w
), z AS (
    SELECT *, CASE WHEN test_se > 0 THEN lift / test_se END AS statistic FROM se
)
SELECT metric, statistic, erfc(ABS(statistic) / SQRT(2.0)) AS p_value,
    CASE WHEN ci_se > 0 THEN lift - 1.959964 * ci_se END AS ci_low,
    CASE WHEN ci_se > 0 THEN lift + 1.959964 * ci_se END AS ci_high,
    COALESCE(erfc(ABS(statistic) / SQRT(2.0)) < 0.05, FALSE) AS significant
FROM z
