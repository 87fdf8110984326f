-- The payments that have a score, numbered in review order.
SELECT row_number() OVER (ORDER BY score DESC, txn_id) AS position, count(*) OVER () AS n, *
FROM scored_payments
WHERE score IS NOT NULL
