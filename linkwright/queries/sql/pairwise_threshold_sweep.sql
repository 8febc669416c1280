-- Pair-level quality at 91 thresholds.
WITH truth AS (
    SELECT DISTINCT source1_entity_id AS s1_id, trim(piece, ' ') AS o_id
    FROM train_ground_truth, unnest(string_split(matched_entity_ids, ',')) AS pieces(piece)
    WHERE trim(piece, ' ') <> ''
),
logged AS (
    SELECT s1_id, o_id, max(proba) AS proba FROM score_log WHERE proba IS NOT NULL GROUP BY ALL
),
labelled AS (
    SELECT s1_id, o_id, proba, truth.o_id IS NOT NULL AS is_true FROM logged LEFT JOIN truth USING (s1_id, o_id)
),
cells AS (
    SELECT threshold,
        count(*) FILTER (proba >= threshold AND is_true) AS tp, count(*) FILTER (proba >= threshold AND NOT is_true) AS fp,
        count(*) FILTER (proba < threshold AND is_true) AS fn, count(*) FILTER (proba < threshold AND NOT is_true) AS tn
    FROM (SELECT step / 100 AS threshold FROM range(5, 96) AS steps(step)) LEFT JOIN labelled ON true
    GROUP BY threshold
),
curve AS (
    SELECT *, tp / greatest(tp + fp, 1) AS match_precision, tp / greatest(tp + fn, 1) AS match_recall,
        coalesce(list_avg([5 * tp / nullif(5 * tp + fn + 4 * fp, 0), 5 * tn / nullif(5 * tn + fp + 4 * fn, 0)]), 0) AS macro_f05
    FROM cells
)
SELECT *, row_number() OVER (ORDER BY round(macro_f05, 9) DESC, threshold) = 1 AS is_best FROM curve
