WITH rulings AS (
    SELECT txn_id, channel, decided_at, isFraud AS ruled FROM fraud_verdicts
    WHERE isFraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY decided_at DESC, verdict_id DESC) = 1
), delays AS (
    SELECT channel, ruled IS DISTINCT FROM isFraud AS differs,
        (epoch_us(decided_at) - epoch_us(TIMESTAMP '2025-03-03') - step::BIGINT * 3600000000) / 3600000000 AS delay,
        if(delay >= 0, delay, NULL) AS hours
    FROM rulings JOIN scored_payments USING (txn_id)
    WHERE step IS NOT NULL
)
SELECT channel, count(*) AS rulings, count(*) FILTER (differs) AS changed, count(*) FILTER (delay < 0) AS predated,
    quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours, quantile_cont(hours, 0.99) AS p99_hours,
    max(hours) AS max_hours,
    avg((hours <= 24)::INT) AS settled_1d, avg((hours <= 168)::INT) AS settled_7d, avg((hours <= 720)::INT) AS settled_30d
FROM delays
GROUP BY channel
