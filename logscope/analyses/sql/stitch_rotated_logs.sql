-- uses: stitched_lines AS lines, assembled_entries AS entries, gaps
SELECT file_name, line_number, log AS log_name, thread, message, time_diff_ms FROM gaps
