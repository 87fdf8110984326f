WITH micro AS (
    SELECT *, step::BIGINT - lag(step) OVER (PARTITION BY nameOrig ORDER BY step) AS gap
    FROM payments
    WHERE amount > 0 AND amount <= 3 AND nameOrig IS NOT NULL AND step IS NOT NULL
), runs AS (SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY nameOrig ORDER BY step) AS run FROM micro)
SELECT nameOrig, min(step) AS first_step, max(step) AS last_step, count(*) AS n, count(DISTINCT nameDest) AS receivers,
    count(*) FILTER (isFraud = 1) AS frauds, sum(amount) AS amount_sum
FROM runs
GROUP BY nameOrig, run
HAVING count(*) >= 3
