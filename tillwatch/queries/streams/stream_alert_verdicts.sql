WITH alerts AS (
    SELECT txn_id, step, score, epoch_us(TIMESTAMP '2025-03-03') + step * 3600000000 AS raised_at
    FROM scored_payments
    WHERE step IS NOT NULL AND score >= 0.5
), verdicts AS (SELECT DISTINCT verdict_id, txn_id, isFraud, epoch_us(decided_at) AS ruled_at FROM fraud_verdicts)
SELECT alerts.txn_id, verdict_id, step, score, isFraud AS verdict_label, (ruled_at - raised_at) // 1000000 AS wait_seconds
FROM alerts LEFT JOIN verdicts
    ON alerts.txn_id = verdicts.txn_id AND ruled_at BETWEEN raised_at AND raised_at + 168 * 3600000000
