-- Mean F0.5 over master records at 16 thresholds.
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
entities AS (
    SELECT entity_id,
        unnest([0.5, 0.6, 0.7, 0.75, 0.8, 0.85, 0.88, 0.9, 0.92, 0.93, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99])::DOUBLE
        AS threshold
    FROM train_source1
),
counts AS (
    SELECT threshold,
        count(*) FILTER (proba >= threshold) AS pred_n, count(*) FILTER (proba >= threshold AND is_true) AS tp,
        count(proba) FILTER (is_true) AS true_n, count(*) FILTER (is_true) AS full_true_n
    FROM entities LEFT JOIN judged ON s1_id = entity_id
    GROUP BY entity_id, threshold
),
curve AS (
    SELECT threshold, count(*) AS entities, sum(pred_n)::BIGINT AS predicted,
        avg(if(pred_n + true_n = 0, 1, 5 * tp / (true_n + 4 * pred_n))) AS macro_f05,
        avg(if(pred_n + full_true_n = 0, 1, 5 * tp / (full_true_n + 4 * pred_n))) AS full_macro_f05
    FROM counts GROUP BY threshold
)
SELECT *,
    row_number() OVER (ORDER BY round(macro_f05, 9) DESC, threshold) = 1 AS is_best,
    row_number() OVER (ORDER BY round(full_macro_f05, 9) DESC, threshold) = 1 AS is_full_best
FROM curve
