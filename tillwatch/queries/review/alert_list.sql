SELECT txn_id, step, amount, nameOrig, nameDest, isFraud, score, threshold FROM ({{scored_with_threshold}}) WHERE alert
