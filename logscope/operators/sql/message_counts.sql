SELECT file_name, message, count(DISTINCT line_number) AS message_count,
    min(line_number) AS first_line
FROM log_entries
GROUP BY ALL
