SELECT band::INT AS band, count(score) AS n, count(*) FILTER (isFraud = 1) AS frauds, avg(score) AS mean_score,
    avg(isFraud) AS fraud_rate, avg((score - isFraud) ** 2) AS brier
FROM range(10) bands (band)
LEFT JOIN (SELECT * FROM scored_payments WHERE score IS NOT NULL AND isFraud IS NOT NULL)
    ON band = least(floor(score * 10), 9)
GROUP BY band
