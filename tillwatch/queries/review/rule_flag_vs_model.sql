SELECT rule_flag, model_alert, count(txn_id) AS n, count(*) FILTER (isFraud = 1) AS frauds,
    count(txn_id) FILTER (isFraud IS NULL) AS unlabelled, coalesce(sum(amount) FILTER (isFraud = 1), 0) AS fraud_amount
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) combinations (rule_flag, model_alert)
LEFT JOIN ({{scored_with_threshold}}) ON rule_flag = ((isFlaggedFraud = 1) IS TRUE) AND model_alert = alert
GROUP BY rule_flag, model_alert
