-- uses: experiment_arms_side_by_side
WITH w AS (
    SELECT *, t_mean - c_mean AS lift,
        CASE WHEN c_users + t_users - 2 > 0
             THEN SQRT(((c_users - 1) * c_variance + (t_users - 1) * t_variance) / (c_users + t_users - 2)) END AS pooled_sd
    FROM experiment_arms_side_by_side
), e AS (
    SELECT *, CASE WHEN is_proportion THEN 2 * ASIN(SQRT(t_mean)) - 2 * ASIN(SQRT(c_mean))
                   WHEN pooled_sd > 0 THEN lift / pooled_sd END AS effect_size
    FROM w
)
SELECT metric, c_mean AS control_mean, t_mean AS treatment_mean, lift AS absolute_lift,
    CASE WHEN c_mean <> 0 THEN lift / c_mean END AS relative_lift,
    effect_size, COALESCE(ABS(effect_size) >= 0.2, FALSE) AS practical
FROM e
