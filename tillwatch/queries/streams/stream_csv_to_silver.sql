WITH ledger AS ({{ingest_csv_to_bronze}})
SELECT * FROM ({{silver_rows}})
