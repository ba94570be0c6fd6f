SELECT file_name, count(DISTINCT line_number) AS line_count FROM log_lines GROUP BY file_name
