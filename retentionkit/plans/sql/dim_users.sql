-- uses: stg_users
SELECT *,
    CAST(DATE_TRUNC('month', signup_date) AS DATE) AS signup_month,
    CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
         WHEN age < 45 THEN '35-44' WHEN age < 60 THEN '45-59' ELSE '60+' END AS age_bucket
FROM stg_users
