SELECT DISTINCT file_name, line_number, line_text, replace(line_text, '"', '') AS unquoted
FROM log_lines
WHERE unquoted <> line_text
