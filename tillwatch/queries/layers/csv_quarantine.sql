WITH judged AS (
    SELECT file_name, line_no, line_text, len(cell)::INT AS cells,
        CASE
            WHEN len(cell) <> 11 THEN NULL
            WHEN cell[1] IS NOT NULL AND step IS NULL THEN 'step'
            WHEN cell[3] IS NOT NULL AND amount IS NULL THEN 'amount'
            WHEN cell[5] IS NOT NULL AND oldbalanceOrg IS NULL THEN 'oldbalanceOrg'
            WHEN cell[6] IS NOT NULL AND newbalanceOrig IS NULL THEN 'newbalanceOrig'
            WHEN cell[8] IS NOT NULL AND oldbalanceDest IS NULL THEN 'oldbalanceDest'
            WHEN cell[9] IS NOT NULL AND newbalanceDest IS NULL THEN 'newbalanceDest'
            WHEN cell[10] IS NOT NULL AND isFraud IS NULL THEN 'isFraud'
            WHEN cell[11] IS NOT NULL AND isFlaggedFraud IS NULL THEN 'isFlaggedFraud'
        END AS bad_column
    FROM ({{parsed_lines}})
)
SELECT file_name, line_no, line_text, cells, if(cells = 11, 'bad_number', 'cell_count') AS reason, bad_column
FROM judged
WHERE cells <> 11 OR bad_column IS NOT NULL
