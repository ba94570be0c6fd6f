-- uses: collected_lines AS lines, headers AS entries, timed
SELECT file_name, thread, max(ms) - min(ms) AS total_time_diff_ms, min(entry_time) AS first_time,
    max(entry_time) AS last_time, count(*) OVER (PARTITION BY file_name) AS ranked_threads
FROM timed
GROUP BY file_name, thread
HAVING count(ms) >= 2
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY total_time_diff_ms DESC, thread) = 1
