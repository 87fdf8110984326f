WITH raised AS (
    SELECT *, step::BIGINT - lag(step) OVER (PARTITION BY nameOrig ORDER BY step) AS gap
    FROM scored_payments
    WHERE score >= 0.5 AND nameOrig IS NOT NULL AND step IS NOT NULL
), runs AS (SELECT *, count(*) FILTER (gap > 24) OVER (PARTITION BY nameOrig ORDER BY step) AS run FROM raised)
SELECT nameOrig, min(step) AS first_step, max(step) AS last_step, count(*) AS alerts,
    coalesce(sum(amount), 0) AS amount_sum, max(score) AS max_score
FROM runs
GROUP BY nameOrig, run
