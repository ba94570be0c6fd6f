-- uses: archived_entries AS entries, gaps
SELECT file_name, thread, sum(time_diff_ms)::BIGINT AS total_time_diff_ms
FROM gaps
WHERE time_diff_ms IS NOT NULL
GROUP BY file_name, thread
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY total_time_diff_ms DESC, thread) = 1
