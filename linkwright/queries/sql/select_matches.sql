-- Candidates, flagged if they are matches.
WITH logged AS (
    SELECT s1_id, o_id, max(proba) AS proba FROM score_log WHERE proba IS NOT NULL GROUP BY ALL
)
SELECT *, proba >= 0.8 AS is_match FROM logged WHERE proba >= 0.1
