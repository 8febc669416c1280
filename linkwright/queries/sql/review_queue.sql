-- The pairs nearest to the threshold on each side, per country.
WITH logged AS (
    SELECT s1_id, o_id, max(proba) AS proba FROM score_log WHERE proba IS NOT NULL GROUP BY ALL
),
noisy AS (
    SELECT * FROM train_source2 UNION SELECT * FROM train_source3
)
SELECT s1_id, o_id, masters.country, proba >= 0.8 AS is_match,
    row_number() OVER (
        PARTITION BY masters.country, proba >= 0.8 ORDER BY if(proba >= 0.8, proba, -proba), s1_id, o_id
    )::INT AS queue_rank,
    proba, masters.business_name AS left_name, noisy.business_name AS right_name
FROM logged JOIN train_source1 AS masters ON masters.entity_id = s1_id JOIN noisy ON noisy.entity_id = o_id
WHERE proba >= 0.1
QUALIFY queue_rank <= 100
