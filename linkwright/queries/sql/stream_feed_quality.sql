-- Invalid, late and hard-to-link changes per day and source.
WITH checked AS (
    SELECT DISTINCT *, CASE entity_id[:3] WHEN 'S2-' THEN 2 WHEN 'S3-' THEN 3 ELSE 0 END AS source,
        if(source > 0 AND change_kind IN ('upsert', 'delete') AND changed_at IS NOT NULL, change_kind, 'invalid') AS kind
    FROM record_feed
)
SELECT received_at::DATE AS received_day, source, count(*) AS changes,
    count(*) FILTER (kind = 'invalid') AS invalid,
    count(*) FILTER (kind = 'upsert') AS upserts,
    count(*) FILTER (kind = 'delete') AS deletes,
    count(*) FILTER (kind <> 'invalid' AND received_at > changed_at + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (kind = 'upsert' AND coalesce(business_address, '') = '') AS no_address,
    count(*) FILTER (kind = 'upsert' AND coalesce(country, '') = '') AS no_country
FROM checked GROUP BY ALL
