-- uses: dim_users, fact_events, fact_survey_responses
SELECT 'plan_type' AS dimension, plan_type AS value, COUNT(*) AS n FROM dim_users GROUP BY plan_type
UNION ALL SELECT 'acquisition_channel', acquisition_channel, COUNT(*) FROM dim_users GROUP BY acquisition_channel
UNION ALL SELECT 'primary_device', primary_device, COUNT(*) FROM dim_users GROUP BY primary_device
UNION ALL SELECT 'event_type', event_type, COUNT(*) FROM fact_events GROUP BY event_type
UNION ALL SELECT 'nps_category', nps_category, COUNT(*) FROM fact_survey_responses GROUP BY nps_category
UNION ALL SELECT 'csat_category', csat_category, COUNT(*) FROM fact_survey_responses GROUP BY csat_category
