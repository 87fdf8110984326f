SELECT position, txn_id, step, amount, score FROM ({{review_order}}) WHERE position <= 50
