-- The side of every master record.
WITH buckets AS (
    SELECT entity_id AS s1_id, (('0x' || md5('split:' || entity_id)[:8])::BIGINT % 100)::INT AS bucket FROM train_source1
)
SELECT *, if(bucket < 85, 'train', 'validation') AS side FROM buckets
