-- The feature matrix of `ledger`.
SELECT txn_id, step, amount, oldbalanceOrg, newbalanceOrig, delta_bal, oldbalanceDest, newbalanceDest,
    newbalanceDest - oldbalanceDest AS delta_bal_dest,
    is_weekend,
    (oldbalanceDest = 0)::INT AS dest_zero_before,
    (newbalanceDest = 0)::INT AS dest_zero_after,
    (abs(amount - delta_bal) <= 1)::INT AS amount_close_to_delta_orig,
    (abs(amount - (newbalanceDest - oldbalanceDest)) <= 1)::INT AS amount_close_to_delta_dest,
    ln(if(amount > -1, 1 + amount, NULL)) AS log_amount,
    amount / nullif(oldbalanceOrg + 1, 0) AS amt_over_old_org,
    amount / nullif(oldbalanceDest + 1, 0) AS amt_over_old_dest,
    (type = 'PAYMENT')::INT AS type_PAYMENT,
    (type = 'TRANSFER')::INT AS type_TRANSFER,
    (type = 'CASH_OUT')::INT AS type_CASH_OUT,
    (type = 'CASH_IN')::INT AS type_CASH_IN,
    (type = 'DEBIT')::INT AS type_DEBIT,
    count(*) OVER (sender RANGE 24 PRECEDING) AS tx_count_orig_1d,
    count(*) OVER (sender RANGE 168 PRECEDING) AS tx_count_orig_7d,
    sum(amount) OVER (sender RANGE 168 PRECEDING) AS sum_amount_orig_7d,
    max(amount) OVER (sender RANGE 720 PRECEDING) AS max_amount_orig_30d,
    count(*) OVER (receiver RANGE 24 PRECEDING) AS tx_count_dest_1d,
    count(*) OVER (receiver RANGE 168 PRECEDING) AS tx_count_dest_7d,
    sum(amount) OVER (receiver RANGE 168 PRECEDING) AS sum_amount_dest_7d,
    max(amount) OVER (receiver RANGE 720 PRECEDING) AS max_amount_dest_30d,
    isFraud
FROM ({{silver_rows}})
WINDOW sender AS (PARTITION BY nameOrig ORDER BY step::BIGINT), receiver AS (PARTITION BY nameDest ORDER BY step::BIGINT)
