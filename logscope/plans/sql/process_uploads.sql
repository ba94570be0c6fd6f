-- uses: accepted, uploaded_lines AS lines, findings
SELECT file_name, upload_id, line_count, entry_count, slowest_thread, total_time_diff_ms,
    top_message, message_count, stall_line, stall_ms
FROM accepted JOIN findings ON log = upload_id
WHERE is_newest
