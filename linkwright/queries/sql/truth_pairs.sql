-- One row per true pair, with the source that its id names.
WITH truth AS (
    SELECT DISTINCT source1_entity_id AS s1_id, trim(piece, ' ') AS o_id
    FROM train_ground_truth, unnest(string_split(matched_entity_ids, ',')) AS pieces(piece)
    WHERE trim(piece, ' ') <> ''
)
SELECT s1_id, o_id, CASE o_id[:3] WHEN 'S2-' THEN 2 WHEN 'S3-' THEN 3 END AS source FROM truth
