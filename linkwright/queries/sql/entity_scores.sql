-- Every master record's F0.5 at the default threshold.
WITH truth AS (
    SELECT DISTINCT source1_entity_id AS s1_id, trim(piece, ' ') AS o_id
    FROM train_ground_truth, unnest(string_split(matched_entity_ids, ',')) AS pieces(piece)
    WHERE trim(piece, ' ') <> ''
),
logged AS (
    SELECT s1_id, o_id, max(proba) AS proba FROM score_log WHERE proba IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT s1_id, o_id, proba, truth.o_id IS NOT NULL AS is_true FROM logged FULL JOIN truth USING (s1_id, o_id)
),
counts AS (
    SELECT entity_id AS s1_id,
        count(*) FILTER (proba >= 0.8) AS pred_n, count(*) FILTER (proba >= 0.8 AND is_true) AS tp,
        count(proba) FILTER (is_true) AS true_n, count(*) FILTER (is_true) AS full_true_n
    FROM train_source1 LEFT JOIN judged ON judged.s1_id = entity_id
    GROUP BY entity_id
)
SELECT *,
    if(pred_n + true_n = 0, 1, 5 * tp / (true_n + 4 * pred_n)) AS f05,
    if(pred_n + full_true_n = 0, 1, 5 * tp / (full_true_n + 4 * pred_n)) AS full_f05
FROM counts
