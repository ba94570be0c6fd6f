-- uses: archived_entries AS entries, gaps
SELECT file_name, thread, max(ms) OVER (PARTITION BY file_name) - ms AS silent_ms,
    max(time_diff_ms) OVER (PARTITION BY file_name, thread) AS longest_gap_ms,
    line_number AS last_line, entry_time AS last_time, class_name, class_line, message
FROM gaps
WHERE ms IS NOT NULL
QUALIFY time_diff_ms IS NULL AND turn > 5 AND silent_ms > greatest(60000, 3 * longest_gap_ms)
