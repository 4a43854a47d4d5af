-- uses: stg_surveys
WITH commented AS (
    SELECT response_id, nps_category,
           list_distinct(regexp_extract_all(
               regexp_replace(lower(comment_text_clean), 'https?://[^ \t\r\n]*', '', 'g'), '\p{L}[\p{L}\p{M}]*')) AS words
    FROM stg_surveys
    WHERE is_known_user AND nps_category IN ('detractor', 'promoter') AND comment_text_clean IS NOT NULL
), sizes AS (
    SELECT count(*) FILTER (WHERE nps_category = 'detractor') AS all_d,
           count(*) FILTER (WHERE nps_category = 'promoter') AS all_p
    FROM commented
), counts AS (
    SELECT word, count(*) FILTER (WHERE nps_category = 'detractor') AS d, count(*) FILTER (WHERE nps_category = 'promoter') AS p
    FROM (SELECT nps_category, unnest(words) AS word FROM commented)
    GROUP BY word
)
SELECT word, d AS detractor_responses, p AS promoter_responses,
       ((d + 0.5) / (all_d - d + 0.5)) / ((p + 0.5) / (all_p - p + 0.5)) AS odds_ratio
FROM counts CROSS JOIN sizes
