-- The rows of `ledger` with the columns that silver adds.
SELECT *,
    (type = 'PAYMENT')::INT AS is_renewal,
    newbalanceOrig - oldbalanceOrg AS delta_bal,
    (step % 7 >= 5)::INT AS is_weekend
FROM ledger
