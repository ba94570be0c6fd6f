-- uses: archived_entries AS entries, bursts
SELECT file_name, thread, burst_number, min(entry_time) AS started_at, max(entry_time) AS ended_at,
    max(ms) - min(ms) AS duration_ms, arg_min(line_number, turn) AS first_line,
    count(*) AS entries, count(*) FILTER (is_error) AS errors, max(working_ms) AS longest_gap_ms
FROM bursts
GROUP BY ALL
