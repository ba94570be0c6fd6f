-- uses: archived_entries AS entries, gaps
SELECT file_name, line_number, thread, class_name, class_line, time_diff_ms
FROM gaps
WHERE time_diff_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY time_diff_ms DESC, line_number) = 1
