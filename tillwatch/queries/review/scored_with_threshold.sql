-- The scored payments with the 99th percentile of all scores and whether they reach it.
SELECT *, (score >= threshold) IS TRUE AS alert
FROM (SELECT *, (SELECT quantile_cont(score, 0.99) FROM scored_payments) AS threshold FROM scored_payments)
