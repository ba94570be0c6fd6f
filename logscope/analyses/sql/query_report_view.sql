-- uses: archived_entries AS entries, gaps
SELECT file_name, line_number, time_diff_ms, ts_text, thread, account_id, log_level, class_name,
    class_line, message
FROM gaps
WHERE log_level IN ('WARN', 'ERROR', 'FATAL') AND time_diff_ms >= 1000
