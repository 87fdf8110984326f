SELECT * EXCLUDE (x), x / (x + 100) AS score
FROM (
    SELECT *, if(amount > 0, amount, 0) * if(type_TRANSFER = 1 OR type_CASH_OUT = 1, 4, 1) AS x
    FROM ({{build_feature_matrix}})
)
