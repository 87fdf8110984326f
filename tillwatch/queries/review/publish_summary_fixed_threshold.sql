SELECT count(*) AS n, avg(score) AS avg_score, count(*) FILTER (isFraud = 1) AS fraud_count,
    count(*) FILTER (score >= 0.5) AS alerts, 0.5::DOUBLE AS threshold
FROM scored_payments
