-- uses: fact_events
SELECT event_date, COUNT(*) AS orphan_events, COUNT(DISTINCT user_id) AS distinct_ids,
       COUNT(*) - COUNT(user_id) AS null_ids
FROM fact_events WHERE NOT is_known_user GROUP BY event_date
