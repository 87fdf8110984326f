SELECT * EXCLUDE (file_name, line_no, line_text, cell) FROM ({{parsed_lines}})
