WITH ledger AS ({{merged_payments}})
SELECT * EXCLUDE (delivery_id), delivery_id FROM ({{silver_rows}})
