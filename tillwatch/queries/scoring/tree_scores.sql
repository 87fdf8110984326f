-- The score of every row of `features` under each model of `trees`.
SELECT txn_id, model_name, 1 / (1 + exp(-sum(leaf_value[-node] ORDER BY tree_no))) AS score
FROM ({{tree_paths}}) JOIN trees USING (tree_id)
WHERE node < 0
GROUP BY txn_id, model_name
