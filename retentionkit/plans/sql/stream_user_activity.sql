-- uses: user_events_agg
SELECT * FROM user_events_agg
