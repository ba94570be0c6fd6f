-- uses: collected_lines AS lines, assembled_entries AS entries, gaps
SELECT file_name, line_number, time_diff_ms, ts_text, thread, account_id, log_level, class_name,
    class_line, message
FROM gaps
