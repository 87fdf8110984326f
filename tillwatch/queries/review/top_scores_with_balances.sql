SELECT position, txn_id, step, amount, oldbalanceOrg, newbalanceOrig, score FROM ({{review_order}}) WHERE position <= 20
