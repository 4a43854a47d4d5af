-- uses: fact_events
SELECT DISTINCT * FROM fact_events
