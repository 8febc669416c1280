-- Every issue of the ground truth with the ids it concerns.
WITH mentions AS (
    SELECT source1_entity_id AS s1_id, trim(piece, ' ') AS o_id
    FROM train_ground_truth, unnest(string_split(matched_entity_ids, ',')) AS pieces(piece)
    WHERE trim(piece, ' ') <> ''
),
noisy AS (
    SELECT * FROM train_source2 UNION SELECT * FROM train_source3
),
pairs AS (
    SELECT s1_id, o_id, count(*) AS times, count(*) OVER (PARTITION BY o_id) AS owners FROM mentions GROUP BY s1_id, o_id
)
SELECT 'unknown_left' AS issue, source1_entity_id AS s1_id, '' AS o_id
FROM train_ground_truth ANTI JOIN train_source1 ON entity_id = source1_entity_id
UNION ALL
SELECT 'no_truth_row', entity_id, '' FROM train_source1 ANTI JOIN train_ground_truth ON entity_id = source1_entity_id
UNION ALL
SELECT 'unknown_right', s1_id, o_id FROM pairs ANTI JOIN noisy ON entity_id = o_id
UNION ALL
SELECT 'repeated_id', s1_id, o_id FROM pairs WHERE times > 1
UNION ALL
SELECT 'shared_right', s1_id, o_id FROM pairs WHERE owners > 1
UNION ALL
SELECT 'country_differs', s1_id, o_id
FROM pairs JOIN train_source1 AS masters ON masters.entity_id = s1_id JOIN noisy ON noisy.entity_id = o_id
WHERE NOT coalesce(masters.country = noisy.country, false)
