-- uses: fact_events
SELECT * FROM fact_events
