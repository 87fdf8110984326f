SELECT txn_id, min(txn_id) OVER same AS first_txn_id, count(*) OVER same AS copies, step, amount
FROM payments
WINDOW same AS (
    PARTITION BY step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig,
        nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
)
QUALIFY txn_id > first_txn_id
