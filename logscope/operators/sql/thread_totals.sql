-- uses: archived_entries AS entries, gaps
SELECT file_name, thread, count(*) AS entries, count(ms) AS timed_entries,
    min(entry_time) AS first_time, max(entry_time) AS last_time,
    sum(time_diff_ms)::BIGINT AS total_time_diff_ms
FROM gaps
GROUP BY ALL
