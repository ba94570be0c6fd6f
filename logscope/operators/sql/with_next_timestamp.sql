-- uses: archived_entries AS entries, gaps
SELECT file_name, line_number, thread, next_time,
    CASE WHEN ms IS NOT NULL THEN next_line END AS next_line
FROM gaps
