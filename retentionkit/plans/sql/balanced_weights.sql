-- uses: stratified_split
WITH train AS (SELECT user_id, churned FROM stratified_split WHERE NOT is_test),
per AS (SELECT churned, COUNT(*) AS n_class FROM train GROUP BY churned),
tot AS (SELECT SUM(n_class) AS n, COUNT(*) AS k FROM per)
SELECT t.user_id, t.churned, CAST(tot.n AS DOUBLE) / (tot.k * p.n_class) AS weight
FROM train t JOIN per p ON t.churned = p.churned, tot
