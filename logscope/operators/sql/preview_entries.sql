-- uses: archived_entries AS entries, gaps
SELECT file_name, line_number, thread, log_level, message, entry_time, next_time
FROM gaps
ORDER BY file_name, line_number
LIMIT 20
