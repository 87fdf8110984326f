WITH dated AS (SELECT * FROM ({{scored_with_threshold}}) WHERE step IS NOT NULL),
victims AS (SELECT nameOrig, count(*) AS frauds, min(step) AS first_fraud_step FROM dated WHERE isFraud = 1 GROUP BY ALL),
flagged AS (
    SELECT victims.*, min(step) FILTER (alert AND step >= first_fraud_step) AS alert_step
    FROM victims JOIN dated USING (nameOrig)
    GROUP BY ALL
)
SELECT flagged.*, alert_step::BIGINT - first_fraud_step AS hours_to_flag,
    count(*) FILTER (isFraud = 1 AND step > alert_step) AS later_frauds,
    coalesce(sum(amount) FILTER (isFraud = 1 AND step > alert_step), 0) AS later_amount
FROM flagged JOIN dated USING (nameOrig)
GROUP BY ALL
