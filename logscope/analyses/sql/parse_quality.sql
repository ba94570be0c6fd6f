-- uses: collected_lines AS lines, headers AS entries, timed
SELECT file_name, count(*) AS line_count, any_value(delivered) - count(*) AS repeated_rows,
    count(*) FILTER (kind = 'header') AS header_lines,
    count(*) FILTER (kind = 'continuation') AS continuation_lines,
    count(*) FILTER (kind = 'preamble') AS preamble_lines,
    count(*) FILTER (kind = 'malformed') AS malformed_lines,
    count(*) FILTER (is_header AND ms IS NULL) AS bad_times,
    count(*) FILTER (log_level NOT IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'))
        AS odd_levels,
    count(*) FILTER (NOT regexp_full_match(class_line, '[0-9]+')) AS odd_class_lines,
    max(length(line_text)) AS longest_line
FROM checked_lines
LEFT JOIN timed USING (file_name, line_number)
JOIN (SELECT file_name, count(*) AS delivered FROM log_lines GROUP BY ALL) USING (file_name)
GROUP BY file_name
