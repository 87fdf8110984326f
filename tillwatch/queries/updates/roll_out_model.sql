WITH ledger AS (SELECT * EXCLUDE (score) FROM scored_payments),
features AS ({{feature_rows}}),
trees AS (SELECT * FROM model_trees WHERE model_name = 'candidate'),
rescored AS MATERIALIZED ({{tree_scores}})
SELECT txn_id, step, model_name, ruled.score AS previous_score, rescored.score, isFraud, verdict_id,
    rescored.score >= (SELECT quantile_cont(score, 0.99) FROM rescored) AS alert
FROM ({{merge_verdicts_into_gold}}) AS ruled JOIN rescored USING (txn_id)
