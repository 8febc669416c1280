WITH scores AS (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('week', scored_at))::INT AS first_version
    FROM score_log
    WHERE proba IS NOT NULL AND scored_at IS NOT NULL AND s1_id IN (SELECT entity_id FROM train_source1)
), versions AS (
    SELECT DISTINCT first_version AS version FROM scores
), listed AS (
    SELECT s1_id, o_id, version, if(proba >= 0.8, 'match', 'candidate') AS status
    FROM scores JOIN versions ON first_version <= version
    QUALIFY row_number() OVER (PARTITION BY s1_id, o_id, version ORDER BY scored_at DESC, proba DESC) = 1
        AND proba >= 0.1
), runs AS (
    SELECT *, version - row_number() OVER (PARTITION BY s1_id, o_id, status ORDER BY version) AS run FROM listed
)
SELECT s1_id, o_id, min(version) AS from_version,
    nullif(max(version), (SELECT max(version) FROM versions)) AS to_version, status
FROM runs
GROUP BY s1_id, o_id, status, run
