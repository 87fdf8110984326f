-- The data lines of the export with their cells and the typed payment columns.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
        lambda cell: nullif(regexp_replace(cell, '^"(.*)"$', '\1'), '')
    ) AS cell
    FROM payment_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
), readings AS (
    SELECT *,
        list_transform(cell, lambda c: if(regexp_full_match(c, '[+-]?[0-9]+'), try_cast(c AS INT), NULL)) AS whole,
        list_transform(cell, lambda c: if(
            regexp_full_match(c, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
            try_cast(trim(c) AS DOUBLE), NULL
        )) AS number
    FROM split
)
SELECT file_name, line_no, line_text, cell,
    whole[1] AS step, cell[2] AS type, number[3] AS amount,
    cell[4] AS nameOrig, number[5] AS oldbalanceOrg, number[6] AS newbalanceOrig,
    cell[7] AS nameDest, number[8] AS oldbalanceDest, number[9] AS newbalanceDest,
    whole[10] AS isFraud, whole[11] AS isFlaggedFraud
FROM readings
