SELECT file_name,
    lag(line_number, 1, 0) OVER (PARTITION BY file_name ORDER BY line_number) + 1 AS first_missing,
    line_number - 1 AS last_missing,
    line_number - first_missing AS missing_lines
FROM (SELECT DISTINCT file_name, line_number FROM log_lines WHERE line_number >= 1)
QUALIFY missing_lines > 0
