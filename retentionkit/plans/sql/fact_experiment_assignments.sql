-- uses: stg_experiment_assignments
SELECT *, CASE WHEN variant = 'treatment' THEN 1 ELSE 0 END AS is_treatment
FROM stg_experiment_assignments
