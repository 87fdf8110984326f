SELECT DISTINCT flagged, score AS threshold, caught / flagged AS precision, caught / greatest(frauds, 1) AS recall
FROM ({{ranked_payments}})
UNION ALL
SELECT 0, NULL, 1, 0
