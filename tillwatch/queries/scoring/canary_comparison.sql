WITH features AS ({{build_feature_matrix}}), trees AS (SELECT * FROM model_trees),
scores AS (SELECT model_name AS part, txn_id, isFraud, score FROM ({{tree_scores}}) JOIN payments USING (txn_id)),
queued AS (
    SELECT *, row_number() OVER (PARTITION BY part ORDER BY score DESC, txn_id)
        <= ceil(0.005 * count(*) OVER (PARTITION BY part)) AS in_queue
    FROM scores
), compared AS (
    SELECT *, in_queue AND count(*) FILTER (in_queue) OVER (PARTITION BY txn_id) = 1 AS alone FROM queued
)
SELECT part AS model_name, avg(score) AS avg_score, roc_auc, pr_auc,
    count(*) FILTER (in_queue) AS queue_size, count(*) FILTER (in_queue AND isFraud = 1) AS caught,
    count(*) FILTER (alone) AS only_here, count(*) FILTER (alone AND isFraud = 1) AS caught_only_here
FROM (SELECT DISTINCT model_name AS part FROM trees) LEFT JOIN compared USING (part) LEFT JOIN ({{areas}}) USING (part)
GROUP BY ALL
