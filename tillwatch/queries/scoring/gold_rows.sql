-- The feature matrix of `ledger`, scored by the current model.
WITH features AS ({{feature_rows}}), trees AS (SELECT * FROM model_trees WHERE model_name = 'current')
SELECT features.*, score FROM features JOIN ({{tree_scores}}) USING (txn_id)
