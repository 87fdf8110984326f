WITH scores AS (
    SELECT ['day', floor(step / 24)::INT::VARCHAR] AS part, * FROM scored_payments WHERE step IS NOT NULL
    UNION ALL
    SELECT ['type', if(type IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT'), type, 'OTHER')], *
    FROM scored_payments
)
SELECT part[1] AS dimension, part[2] AS segment, n, frauds, roc_auc, pr_auc,
    avg(isFraud) AS precision_p005, sum(isFraud) / greatest(frauds, 1) AS recall_p005
FROM ({{ranked_scores}}) JOIN ({{areas}}) USING (part, n, frauds)
WHERE position <= ceil(0.005 * n)
GROUP BY part, n, frauds, roc_auc, pr_auc
