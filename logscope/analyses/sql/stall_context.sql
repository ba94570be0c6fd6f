-- uses: archived_entries AS entries, gaps
WITH stalls AS (
    SELECT DISTINCT ON (file_name) file_name, thread, turn AS stall_turn
    FROM gaps WHERE time_diff_ms IS NOT NULL ORDER BY file_name, time_diff_ms DESC, line_number
)
SELECT file_name, (turn - stall_turn)::INTEGER AS step, line_number, thread, entry_time,
    time_diff_ms, log_level, message
FROM gaps JOIN stalls USING (file_name, thread)
WHERE ms IS NOT NULL AND abs(turn - stall_turn) <= 5
