WITH features AS (
    SELECT * FROM ({{build_feature_matrix}})
    WHERE txn_id IN (SELECT txn_id FROM ({{time_split_weights}}) WHERE split = 'valid')
),
trees AS (SELECT * FROM model_trees WHERE model_name = 'current'),
scores AS (
    SELECT tree_no AS part, txn_id, isFraud, sum(leaf_value[-node]) OVER (PARTITION BY txn_id ORDER BY tree_no) AS score
    FROM ({{tree_paths}}) JOIN trees USING (tree_id) JOIN payments USING (txn_id)
    WHERE node < 0
),
measured AS (SELECT tree_no, roc_auc, pr_auc FROM trees LEFT JOIN ({{areas}}) ON part = tree_no)
SELECT *, tree_no IS NOT DISTINCT FROM (
    SELECT min(tree_no) FROM measured WHERE pr_auc >= (SELECT max(pr_auc) FROM measured) - 1e-9
) AS is_best
FROM measured
