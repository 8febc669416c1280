-- Match lists by every pair's latest score.
WITH latest AS (
    SELECT s1_id, o_id, last(proba ORDER BY scored_at, proba) AS proba
    FROM score_log WHERE proba IS NOT NULL AND scored_at IS NOT NULL
    GROUP BY s1_id, o_id
)
SELECT s1_id, count(*) AS pairs, count(*) FILTER (proba >= 0.8) AS matches,
    string_agg(o_id, ',' ORDER BY o_id) FILTER (proba >= 0.8) AS matched_entity_ids
FROM latest GROUP BY s1_id
