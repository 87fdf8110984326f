WITH features AS ({{build_feature_matrix}})
SELECT feature, CASE isFraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'legit' ELSE 'unlabelled' END AS label,
    count(*) AS n, count(*) FILTER (value IS NULL) AS null_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM ({{feature_values}})
GROUP BY ALL
