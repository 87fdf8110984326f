WITH arrivals AS (
    SELECT * FROM payment_feed ANTI JOIN payments USING (txn_id)
    WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at, delivery_id) = 1
), ledger AS (
    SELECT *, 0::BIGINT AS turn, false AS wanted FROM payments
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY received_at, delivery_id) AS turn, true AS wanted FROM arrivals
), features AS (
    SELECT *
    FROM (SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_[0-9]+d$')) FROM ({{feature_rows}}))
    JOIN ({{velocity_in_turn}}) USING (txn_id)
), trees AS (SELECT * FROM model_trees WHERE model_name = 'current')
SELECT txn_id, step, tx_count_orig_1d, tx_count_orig_7d, sum_amount_orig_7d, max_amount_orig_30d,
    tx_count_dest_1d, tx_count_dest_7d, sum_amount_dest_7d, max_amount_dest_30d, score
FROM features JOIN ({{tree_scores}}) USING (txn_id)
