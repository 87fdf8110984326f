WITH ledger AS (SELECT * FROM payments)
SELECT * FROM ({{feature_rows}})
