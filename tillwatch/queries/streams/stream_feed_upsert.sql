SELECT txn_id, delivery_id, versions, latest.* EXCLUDE (txn_id, delivery_id, received_at)
FROM ({{latest_deliveries}}) latest
JOIN (SELECT txn_id, count(DISTINCT delivery_id) AS versions FROM payment_feed GROUP BY txn_id) USING (txn_id)
