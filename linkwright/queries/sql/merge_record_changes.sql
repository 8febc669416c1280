-- The noisy records after the latest valid change of each.
WITH noisy AS (
    SELECT * FROM train_source2 UNION SELECT * FROM train_source3
),
valid AS (
    SELECT DISTINCT * FROM record_feed
    WHERE entity_id[:3] IN ('S2-', 'S3-') AND change_kind IN ('upsert', 'delete') AND changed_at IS NOT NULL
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id) AS changes FROM valid
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT entity_id, entity_id[2]::INT AS source, business_name, business_address, country,
    if(entity_id IN (SELECT entity_id FROM noisy), 'updated', 'inserted') AS origin, change_id
FROM latest WHERE change_kind = 'upsert'
UNION ALL
SELECT entity_id, entity_id[2]::INT, business_name, business_address, country, 'unchanged', NULL
FROM noisy ANTI JOIN latest USING (entity_id)
