-- uses: stg_surveys
SELECT *,
    CAST((csat_score - 1) * 2.5 AS DOUBLE) AS csat_score_0_to_10,
    CASE WHEN comment_text_clean IS NOT NULL AND LENGTH(comment_text_clean) > 50 THEN 1 ELSE 0 END
        AS has_meaningful_comment
FROM stg_surveys
