SELECT txn_id, side, account, step, lag(txn_id) OVER own AS previous_txn_id, opening - lag(closing) OVER own AS gap
FROM ({{account_entries}})
WINDOW own AS (PARTITION BY account ORDER BY step, txn_id, side DESC)
QUALIFY abs(gap) > 1
