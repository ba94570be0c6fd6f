-- The counts and the three findings of every log that has lines.
-- uses: assembled_entries AS entries, gaps
WITH counts AS (
    SELECT log, count(*) AS line_count, count(reason) AS malformed_lines,
        count(*) FILTER (is_header) AS entry_count
    FROM checked_lines GROUP BY log
), slowest AS (
    SELECT DISTINCT ON (log) * FROM (
        SELECT log, thread AS slowest_thread, sum(time_diff_ms)::BIGINT AS total_time_diff_ms
        FROM gaps WHERE time_diff_ms IS NOT NULL GROUP BY ALL
    ) ORDER BY log, total_time_diff_ms DESC, slowest_thread
), commonest AS (
    SELECT DISTINCT ON (log) * FROM (
        SELECT log, message AS top_message, count(*) AS message_count FROM gaps GROUP BY ALL
    ) ORDER BY log, message_count DESC, top_message
), longest AS (
    SELECT DISTINCT ON (log) log, line_number AS stall_line, time_diff_ms AS stall_ms
    FROM gaps WHERE time_diff_ms IS NOT NULL ORDER BY log, time_diff_ms DESC, line_number
)
SELECT *,
    'Thread with maximum total time difference: ' || slowest_thread
        || ' with total time taken: ' || total_time_diff_ms || ' ms' AS max_thread_execution,
    'Log message printed maximum times: ' || top_message
        || ' with count: ' || message_count AS most_frequent_message,
    'Maximum time a thread stopped at a line: ' || stall_line
        || ' with time difference: ' || stall_ms || ' ms' AS max_thread_stop_time
FROM counts
LEFT JOIN slowest USING (log) LEFT JOIN commonest USING (log) LEFT JOIN longest USING (log)
