WITH added AS (
    SELECT * FROM ({{latest_deliveries}}) ANTI JOIN payments USING (txn_id)
    WHERE floor(step / 24) > (SELECT coalesce(floor(max(step) / 24), '-inf'::DOUBLE) FROM payments)
), ledger AS (SELECT * FROM payments UNION ALL BY NAME SELECT * FROM added)
SELECT txn_id, step, amount, tx_count_orig_1d, tx_count_orig_7d, sum_amount_orig_7d, max_amount_orig_30d,
    tx_count_dest_1d, tx_count_dest_7d, sum_amount_dest_7d, max_amount_dest_30d, score
FROM ({{gold_rows}}) SEMI JOIN added USING (txn_id)
