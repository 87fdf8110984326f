WITH points AS (
    SELECT DISTINCT score AS threshold, count(*) OVER above AS alerts, sum(isFraud) OVER above::BIGINT AS caught,
        sum(if(isFraud = 1 AND amount > 0, amount, 0)) OVER above AS caught_amount
    FROM scored_payments
    WHERE score IS NOT NULL AND isFraud IS NOT NULL
    WINDOW above AS (ORDER BY score DESC)
    UNION ALL SELECT NULL, 0, 0, 0
)
SELECT *, caught_amount - review_cost * alerts AS net_saving
FROM (SELECT unnest([1, 10, 100, 1000])::DOUBLE AS review_cost, * FROM points)
QUALIFY row_number() OVER (PARTITION BY review_cost ORDER BY net_saving DESC, alerts) = 1
