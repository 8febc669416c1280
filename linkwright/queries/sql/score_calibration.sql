-- Predicted against observed match rates in ten bands.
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
)
SELECT band::INT AS band, count(proba) AS pairs, count(*) FILTER (is_true) AS positives,
    avg(proba) AS mean_proba, avg(is_true::INT) AS match_rate, avg((proba - is_true::INT) ** 2) AS brier
FROM range(10) AS bands(band) LEFT JOIN labelled ON band = least(floor(10 * proba), 9)
GROUP BY bands.band
