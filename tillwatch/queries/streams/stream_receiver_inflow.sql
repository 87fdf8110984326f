SELECT nameDest, window_start, count(*) AS n, sum(amount) AS amount_sum, max(amount) AS amount_max
FROM (SELECT *, step::BIGINT - unnest(range(24)) AS window_start FROM payments WHERE nameDest IS NOT NULL)
WHERE window_start % 6 = 0
GROUP BY nameDest, window_start
