-- Each payment once under its sender and once under its receiver, where the name and the step are known.
SELECT * FROM (
    SELECT txn_id, step, amount, 'orig' AS side, nameOrig AS account, oldbalanceOrg AS opening, newbalanceOrig AS closing
    FROM payments
    UNION ALL
    SELECT txn_id, step, amount, 'dest', nameDest, oldbalanceDest, newbalanceDest FROM payments
)
WHERE account IS NOT NULL AND step IS NOT NULL
