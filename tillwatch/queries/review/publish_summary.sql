SELECT count(*) AS n, avg(score) AS avg_score, count(*) FILTER (isFraud = 1) AS fraud_count,
    count(*) FILTER (alert) AS alerts, max(threshold) AS threshold
FROM ({{scored_with_threshold}})
