WITH features AS ({{build_feature_matrix}}),
scores AS (
    SELECT feature AS part, txn_id, isFraud, if(feature LIKE 'sum_amount%', round(value, 2), value) AS score
    FROM ({{feature_values}})
)
SELECT feature, coalesce(n, 0) AS n, coalesce(frauds, 0) AS frauds, roc_auc
FROM ({{feature_names}}) LEFT JOIN ({{areas}}) ON feature = part
