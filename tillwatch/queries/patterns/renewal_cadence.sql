WITH charges AS (
    SELECT *, step::BIGINT - lag(step) OVER pair AS gap, lag(amount) OVER pair AS earlier_amount
    FROM payments
    WHERE type = 'PAYMENT' AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND step IS NOT NULL AND amount IS NOT NULL
    WINDOW pair AS (PARTITION BY nameOrig, nameDest ORDER BY step, txn_id)
)
SELECT nameOrig, nameDest, count(*) AS charges, min(step) AS first_step, max(step) AS last_step,
    median(gap) FILTER (gap > 0)::DOUBLE AS median_gap, last(amount ORDER BY step, txn_id) AS last_amount,
    count(*) FILTER (amount <> earlier_amount) AS price_changes
FROM charges
GROUP BY nameOrig, nameDest
HAVING count(DISTINCT step) >= 3
