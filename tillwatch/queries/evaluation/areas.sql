-- ROC-AUC by the rank-sum formula, and average precision, for each `part` of `scores`.
SELECT part, n, frauds,
    (sum(n - flagged + (tied_rows + 1) / 2) FILTER (isFraud = 1) - frauds * (frauds + 1) / 2)
        / nullif(frauds * (n - frauds), 0) AS roc_auc,
    avg(caught / flagged) FILTER (isFraud = 1 AND frauds < n) AS pr_auc
FROM ({{ranked_scores}})
GROUP BY part, n, frauds
