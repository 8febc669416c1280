-- The two strongest claims on every matched noisy record.
WITH logged AS (
    SELECT s1_id, o_id, max(proba) AS proba FROM score_log WHERE proba IS NOT NULL GROUP BY ALL
),
contests AS (
    SELECT o_id, list(s1_id ORDER BY proba DESC, s1_id) AS masters, list(proba ORDER BY proba DESC) AS scores
    FROM logged WHERE proba >= 0.8 GROUP BY o_id
)
SELECT o_id, masters[1] AS s1_id, scores[1] AS proba, masters[2] AS runner_up_id, scores[2] AS runner_up_proba,
    len(masters) AS claims
FROM contests
