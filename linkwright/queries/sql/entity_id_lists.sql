-- Every master record's candidate list and match list.
WITH logged AS (
    SELECT s1_id, o_id, max(proba) AS proba FROM score_log WHERE proba IS NOT NULL GROUP BY ALL
)
SELECT entity_id AS source1_entity_id,
    string_agg(o_id, ',' ORDER BY o_id) FILTER (proba >= 0.1) AS candidate_entity_ids,
    string_agg(o_id, ',' ORDER BY o_id) FILTER (proba >= 0.8) AS matched_entity_ids
FROM train_source1 LEFT JOIN logged ON s1_id = entity_id
GROUP BY entity_id
