-- The records on each side per split, noisy source and country.
WITH records AS (
    SELECT 'train' AS split, 1 AS origin, entity_id, country FROM train_source1
    UNION SELECT 'train', 2, entity_id, country FROM train_source2
    UNION SELECT 'train', 3, entity_id, country FROM train_source3
    UNION SELECT 'test', 1, entity_id, country FROM test_source1
    UNION SELECT 'test', 2, entity_id, country FROM test_source2
    UNION SELECT 'test', 3, entity_id, country FROM test_source3
),
sizes AS (
    SELECT split, source, country,
        count(*) FILTER (origin = 1) AS left_records, count(*) FILTER (origin = source) AS right_records
    FROM records, unnest([2, 3]) AS sources(source)
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT *, left_records * right_records > 0 AS on_both_sides, left_records * right_records AS possible_pairs FROM sizes
