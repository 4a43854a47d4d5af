-- uses: stg_users
WITH typed AS (
    SELECT
        response_id, user_id,
        COALESCE(TRY_STRPTIME(TRIM(response_date, ' '), '%d-%m-%Y'),
                 TRY_STRPTIME(TRIM(response_date, ' '), '%Y-%m-%d'))::DATE AS response_date,
        CASE WHEN TRY_CAST(TRIM(nps_score, ' ') AS DECIMAL(38,0)) BETWEEN 0 AND 10
             THEN CAST(TRY_CAST(TRIM(nps_score, ' ') AS DECIMAL(38,0)) AS INTEGER) END AS nps_score,
        CASE WHEN TRY_CAST(TRIM(csat_score, ' ') AS DECIMAL(38,0)) BETWEEN 1 AND 5
             THEN CAST(TRY_CAST(TRIM(csat_score, ' ') AS DECIMAL(38,0)) AS INTEGER) END AS csat_score,
        CASE WHEN LOWER(TRIM(ease_of_use, ' ')) IN ('very_easy','vry_easy') THEN 'very_easy'
             WHEN LOWER(TRIM(ease_of_use, ' ')) IN ('easy','neutral','hard','very_difficult') THEN LOWER(TRIM(ease_of_use, ' '))
             END AS ease_of_use,
        comment_text
    FROM survey_responses_raw
)
SELECT
    t.response_id, t.user_id, t.response_date,
    t.nps_score,
    CASE WHEN t.nps_score IS NULL THEN 'no response' WHEN t.nps_score <= 6 THEN 'detractor'
         WHEN t.nps_score <= 8 THEN 'passive' ELSE 'promoter' END AS nps_category,
    t.csat_score,
    CASE WHEN t.csat_score IS NULL THEN 'no response' WHEN t.csat_score <= 2 THEN 'low'
         WHEN t.csat_score = 3 THEN 'neutral' ELSE 'high' END AS csat_category,
    t.ease_of_use,
    t.comment_text,
    TRIM(REGEXP_REPLACE(t.comment_text, '<[^>]+>', '', 'g'), ' ') AS comment_text_clean,
    COALESCE(LOWER(t.comment_text) LIKE '%http%', FALSE) AS has_url,
    COALESCE(CONTAINS(t.comment_text, '<') AND CONTAINS(t.comment_text, '>'), FALSE) AS has_html,
    u.user_id IS NOT NULL AS is_known_user
FROM typed t LEFT JOIN stg_users u ON t.user_id = u.user_id
