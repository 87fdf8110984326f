WITH checked AS (
    SELECT floor(step / 24)::INT AS day,
        step IS NULL AS null_step, type IS NULL AS null_type, amount IS NULL AS null_amount,
        nameOrig IS NULL AS null_nameOrig, nameDest IS NULL AS null_nameDest,
        oldbalanceOrg IS NULL AS null_oldbalanceOrg, newbalanceOrig IS NULL AS null_newbalanceOrig,
        oldbalanceDest IS NULL AS null_oldbalanceDest, newbalanceDest IS NULL AS null_newbalanceDest,
        isFraud IS NULL AS null_isFraud, isFlaggedFraud IS NULL AS null_isFlaggedFraud,
        (type NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT')) IS TRUE AS unknown_type,
        (amount < 0) IS TRUE AS negative_amount,
        (oldbalanceOrg < 0 OR newbalanceOrig < 0 OR oldbalanceDest < 0 OR newbalanceDest < 0) IS TRUE AS negative_balance,
        (step < 0) IS TRUE AS negative_step
    FROM payments
)
SELECT day, check_name, count(*) AS n, count(*) FILTER (fails) AS failed, avg(fails::INT) AS failed_share
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (day)) INTO NAME check_name VALUE fails)
GROUP BY day, check_name
