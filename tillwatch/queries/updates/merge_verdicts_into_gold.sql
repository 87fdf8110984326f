WITH rulings AS (
    SELECT txn_id, verdict_id, isFraud AS ruled FROM fraud_verdicts
    WHERE isFraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY decided_at DESC, verdict_id DESC) = 1
)
SELECT txn_id, step, score, isFraud AS previous_label, coalesce(ruled, isFraud) AS isFraud, verdict_id
FROM scored_payments LEFT JOIN rulings USING (txn_id)
