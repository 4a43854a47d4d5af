-- uses: ftr_churn
WITH a AS (
    SELECT experiment_variant AS arm, CAST(age AS DOUBLE) AS age,
        CASE WHEN plan_type = 'free' THEN 1.0 ELSE 0.0 END AS plan_free,
        CASE WHEN plan_type = 'basic' THEN 1.0 ELSE 0.0 END AS plan_basic,
        CASE WHEN plan_type = 'premium' THEN 1.0 ELSE 0.0 END AS plan_premium,
        CASE WHEN age IS NULL THEN 1.0 ELSE 0.0 END AS age_missing
    FROM ftr_churn WHERE experiment_variant IN ('control', 'treatment')
), long AS (
    UNPIVOT a ON age, plan_free, plan_basic, plan_premium, age_missing INTO NAME attribute VALUE x
), per AS (
    SELECT attribute, AVG(x) FILTER (WHERE arm = 'control') AS mc, AVG(x) FILTER (WHERE arm = 'treatment') AS mt,
        VAR_SAMP(x) FILTER (WHERE arm = 'control') AS vc, VAR_SAMP(x) FILTER (WHERE arm = 'treatment') AS vt
    FROM long GROUP BY attribute
), sizes AS (
    SELECT CAST(COUNT(*) FILTER (WHERE arm = 'control') AS DOUBLE) AS nc,
           CAST(COUNT(*) FILTER (WHERE arm = 'treatment') AS DOUBLE) AS nt FROM a
), chi AS (
    SELECT nc, nt, CASE WHEN nc + nt > 0 THEN (nc - (nc + nt) / 2) * (nc - (nc + nt) / 2) / ((nc + nt) / 2)
        + (nt - (nc + nt) / 2) * (nt - (nc + nt) / 2) / ((nc + nt) / 2) END AS chi2 FROM sizes
)
SELECT 'arm_size' AS attribute, nc AS control_value, nt AS treatment_value, chi2 AS statistic,
    erfc(SQRT(chi2 / 2)) AS p_value
FROM chi
UNION ALL
SELECT attribute, mc, mt,
    CASE WHEN SQRT((vc + vt) / 2) <> 0 THEN (mt - mc) / SQRT((vc + vt) / 2) END, CAST(NULL AS DOUBLE)
FROM per
