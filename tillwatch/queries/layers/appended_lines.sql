-- The result of append_csv_export but for the ids, whose values are the loader's choice.
WITH loads AS (
    SELECT file_name, (2 - row_number() OVER (ORDER BY file_name) % 2)::INT AS load_no
    FROM (SELECT DISTINCT file_name FROM payment_lines)
), ledger AS (
    SELECT file_name, line_no, load_no, parsed.* EXCLUDE (file_name, line_no, line_text, cell)
    FROM ({{parsed_lines}}) AS parsed JOIN loads USING (file_name)
)
SELECT * FROM ({{silver_rows}})
