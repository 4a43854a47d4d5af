-- uses: stg_events
SELECT *,
    CAST(DAYOFWEEK(event_date) AS INTEGER) AS event_day_of_week,
    CASE WHEN event_type IN ('app_open','complete_session','view_paywall','start_trial') THEN 1 ELSE 0 END
        AS is_engagement_event
FROM stg_events
