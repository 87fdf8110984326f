-- The last delivery of each payment in the feed.
SELECT * FROM payment_feed
WHERE txn_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, delivery_id DESC) = 1
