SELECT floor(step / 24)::INT AS day, row_number() OVER (PARTITION BY day ORDER BY score DESC, txn_id) AS position,
    txn_id, amount, nameOrig, nameDest, score
FROM scored_payments
WHERE step IS NOT NULL AND score IS NOT NULL
QUALIFY position <= ceil(0.005 * count(*) OVER (PARTITION BY day))
