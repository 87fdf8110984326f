WITH scores AS (SELECT 'all' AS part, * FROM scored_payments)
SELECT max(roc_auc) AS roc_auc, max(pr_auc) AS pr_auc,
    avg(isFraud) FILTER (position <= greatest(1, floor(0.001 * n))) AS precision_p001,
    sum(isFraud) FILTER (position <= greatest(1, floor(0.001 * n))) / greatest(max(frauds), 1) AS recall_p001,
    avg(isFraud) FILTER (position <= greatest(1, floor(0.005 * n))) AS precision_p005,
    sum(isFraud) FILTER (position <= greatest(1, floor(0.005 * n))) / greatest(max(frauds), 1) AS recall_p005,
    avg(isFraud) FILTER (position <= greatest(1, floor(0.010 * n))) AS precision_p010,
    sum(isFraud) FILTER (position <= greatest(1, floor(0.010 * n))) / greatest(max(frauds), 1) AS recall_p010
FROM ({{ranked_scores}}) JOIN ({{areas}}) USING (part, n, frauds)
