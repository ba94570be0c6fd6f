-- uses: archived_entries AS entries, gaps
SELECT file_name, line_number, thread, ts_text, entry_time, next_time, time_diff_ms FROM gaps
