WITH features AS ({{build_feature_matrix}}),
sided AS (
    SELECT feature, if(feature LIKE 'sum_amount%', round(value, 2), value) AS value, split = 'train' AS trains
    FROM ({{feature_values}}) JOIN ({{time_split_weights}}) USING (txn_id)
    WHERE value IS NOT NULL
), shares AS (
    SELECT feature, trains,
        count(*) FILTER (trains) OVER so_far / nullif(count(*) FILTER (trains) OVER whole, 0) AS earlier,
        count(*) FILTER (NOT trains) OVER so_far / nullif(count(*) FILTER (NOT trains) OVER whole, 0) AS later
    FROM sided
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (trains) AS train_n, count(*) FILTER (NOT trains) AS valid_n,
    max(abs(earlier - later)) AS ks
FROM ({{feature_names}}) LEFT JOIN shares USING (feature)
GROUP BY feature
