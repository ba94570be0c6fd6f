-- uses: archived_entries AS entries, gaps
SELECT stall.file_name, stall.line_number, stall.thread, stall.time_diff_ms,
    count(other.ms) AS other_entries, count(*) FILTER (other.is_error) AS other_errors,
    max([other.ms, other.line_number])[2] AS last_other_line
FROM (SELECT * FROM gaps WHERE time_diff_ms >= 5000) AS stall
LEFT JOIN timed AS other
    ON other.file_name = stall.file_name AND other.thread <> stall.thread
    AND other.ms > stall.ms AND other.ms < stall.ms + stall.time_diff_ms
GROUP BY 1, 2, 3, 4
