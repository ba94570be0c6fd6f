-- uses: archived_entries AS entries, gaps
SELECT file_name, line_number, thread, class_name, class_line, entry_time AS stalled_at,
    next_line AS resumed_line, time_diff_ms
FROM gaps
WHERE time_diff_ms BETWEEN 5000 AND 60000
