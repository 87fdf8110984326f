SELECT position, txn_id, step, type, amount, nameOrig, nameDest, score
FROM ({{review_order}})
WHERE position <= ceil(0.005 * n)
