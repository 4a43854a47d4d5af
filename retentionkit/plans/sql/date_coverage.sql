-- uses: dim_users, fact_events, fact_subscriptions_clean
SELECT (SELECT MIN(signup_date) FROM dim_users) AS min_signup,
       (SELECT MAX(signup_date) FROM dim_users) AS max_signup,
       (SELECT MIN(event_date) FROM fact_events) AS min_event,
       (SELECT MAX(event_date) FROM fact_events) AS max_event,
       (SELECT MIN(start_date) FROM fact_subscriptions_clean) AS min_sub_start,
       (SELECT MAX(end_date) FROM fact_subscriptions_clean) AS max_sub_end
