-- The latest version of every changed record.
WITH valid AS (
    SELECT DISTINCT * FROM record_feed
    WHERE entity_id[:3] IN ('S2-', 'S3-') AND change_kind IN ('upsert', 'delete') AND changed_at IS NOT NULL
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id) AS changes FROM valid
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT entity_id, change_id, change_kind = 'delete' AS is_deleted,
    if(is_deleted, NULL, business_name) AS business_name,
    if(is_deleted, NULL, business_address) AS business_address,
    if(is_deleted, NULL, country) AS country,
    changes
FROM latest
