WITH dated AS (
    SELECT *, (step - 24 * floor(step / 24))::INT AS hour_of_day,
        if(type IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT'), type, 'OTHER') AS kind
    FROM payments
    WHERE step IS NOT NULL
)
SELECT hour_of_day, coalesce(kind, 'ALL') AS type_group, count(*) AS n, count(isFraud) AS labelled,
    count(*) FILTER (isFraud = 1) AS frauds, avg(isFraud) AS fraud_rate, coalesce(sum(amount), 0) AS amount_sum
FROM dated
GROUP BY hour_of_day, ROLLUP (kind)
