-- uses: model_inputs
WITH sizes AS (
    SELECT churned, COUNT(*) AS n, COUNT(*) // 4 AS base, COUNT(*) % 4 AS rem FROM model_inputs GROUP BY churned
), target AS (
    SELECT (SUM(n) + 3) // 4 - SUM(base) AS extra FROM sizes
), quota AS (
    SELECT s.churned, s.base + CASE WHEN s.rem > 0 AND ROW_NUMBER() OVER (
        ORDER BY (s.rem > 0) DESC, s.rem DESC, s.churned) <= t.extra THEN 1 ELSE 0 END AS quota
    FROM sizes s, target t
), ranked AS (
    SELECT user_id, churned, ROW_NUMBER() OVER (
        PARTITION BY churned ORDER BY MD5('42:' || user_id), user_id) AS rk
    FROM model_inputs
)
SELECT r.user_id, r.churned, r.rk <= q.quota AS is_test
FROM ranked r JOIN quota q ON r.churned = q.churned
