WITH earlier AS (SELECT txn_id, score AS previous_score FROM ({{score_to_gold}})),
updated AS (WITH ledger AS ({{merged_payments}}) SELECT * FROM ({{gold_rows}}))
SELECT txn_id, step, tx_count_orig_1d, tx_count_orig_7d, sum_amount_orig_7d, max_amount_orig_30d,
    tx_count_dest_1d, tx_count_dest_7d, sum_amount_dest_7d, max_amount_dest_30d, previous_score, score
FROM updated LEFT JOIN earlier USING (txn_id)
