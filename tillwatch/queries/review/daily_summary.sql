WITH days AS (
    SELECT *, floor(step / 24)::INT AS day, quantile_cont(score, 0.99) OVER (PARTITION BY day) AS threshold
    FROM scored_payments
    WHERE step IS NOT NULL
)
SELECT day, count(*) AS n, avg(score) AS avg_score, count(*) FILTER (isFraud = 1) AS fraud_count,
    count(*) FILTER (score >= threshold) AS alerts, threshold
FROM days
GROUP BY day, threshold
