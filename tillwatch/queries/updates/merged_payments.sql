-- The ledger after the feed.
WITH latest AS ({{latest_deliveries}})
SELECT * FROM payments ANTI JOIN latest USING (txn_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM latest
