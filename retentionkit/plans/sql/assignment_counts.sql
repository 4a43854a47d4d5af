-- uses: fact_experiment_assignments
SELECT experiment_name, variant, CAST(COUNT(*) AS BIGINT) AS assignments
FROM fact_experiment_assignments GROUP BY experiment_name, variant
