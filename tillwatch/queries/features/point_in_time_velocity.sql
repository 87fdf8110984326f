WITH ledger AS (SELECT *, row_number() OVER (ORDER BY step, txn_id) AS turn, true AS wanted FROM payments)
SELECT txn_id, step, velocity.* EXCLUDE (txn_id) FROM payments JOIN ({{velocity_in_turn}}) velocity USING (txn_id)
