-- ROC area by the rank-sum formula, average precision and log loss per scope.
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
scoped AS (
    SELECT 'all' AS scope, * FROM labelled
    UNION ALL SELECT 'source' || o_id[2], * FROM labelled WHERE o_id[:3] IN ('S2-', 'S3-')
),
ranked AS (
    SELECT *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(is_true::INT) OVER (PARTITION BY scope ORDER BY proba DESC) AS share_from_here
    FROM scoped
    WINDOW rising AS (PARTITION BY scope ORDER BY proba)
)
SELECT scope, count(*) AS pairs, count(*) FILTER (is_true) AS positives,
    (sum(mid_rank) FILTER (is_true) - positives * (positives + 1) / 2) / nullif(positives * (pairs - positives), 0) AS roc_auc,
    avg(share_from_here) FILTER (is_true) AS average_precision,
    avg(-ln(greatest(if(is_true, proba, 1 - proba), 1e-15))) AS log_loss
FROM ranked GROUP BY scope
