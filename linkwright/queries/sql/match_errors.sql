-- Wrong decisions with the raw values of both records.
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
noisy AS (
    SELECT * FROM train_source2 UNION SELECT * FROM train_source3
)
SELECT s1_id, o_id,
    CASE WHEN NOT is_true THEN 'false_match' WHEN proba IS NULL THEN 'not_scored' ELSE 'low_score' END AS error_kind,
    proba, masters.business_name AS left_name, masters.business_address AS left_address,
    noisy.business_name AS right_name, noisy.business_address AS right_address
FROM judged LEFT JOIN train_source1 AS masters ON masters.entity_id = s1_id LEFT JOIN noisy ON noisy.entity_id = o_id
WHERE is_true <> coalesce(proba >= 0.8, false)
