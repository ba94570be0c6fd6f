-- The distinct collected lines. `log` and `place` say how the later steps group and order them.
SELECT DISTINCT file_name AS log, line_number AS place, file_name, line_number, line_text
FROM log_lines
