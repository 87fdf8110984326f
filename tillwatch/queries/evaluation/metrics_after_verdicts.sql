WITH rulings AS (
    SELECT txn_id, arg_max(isFraud, (decided_at, verdict_id)) AS ruled
    FROM fraud_verdicts
    WHERE isFraud IS NOT NULL
    GROUP BY txn_id
), scores AS (
    SELECT unnest(['at_scoring', 'after_verdicts']) AS part, unnest([isFraud, coalesce(ruled, isFraud)]) AS isFraud,
        txn_id, score
    FROM scored_payments LEFT JOIN rulings USING (txn_id)
)
SELECT labels, coalesce(n, 0) AS n, coalesce(frauds, 0) AS frauds, roc_auc, pr_auc
FROM (SELECT unnest(['at_scoring', 'after_verdicts']) AS labels) LEFT JOIN ({{areas}}) ON labels = part
