-- uses: archived_entries AS entries, gaps
WITH runs AS (
    SELECT *, turn - row_number() OVER (PARTITION BY log, thread, message ORDER BY turn) AS run
    FROM gaps WHERE ms IS NOT NULL
)
SELECT file_name, arg_min(line_number, turn) AS first_line, arg_max(line_number, turn) AS last_line,
    thread, message, count(*) AS repeats, min(entry_time) AS started_at,
    max(ms) - min(ms) AS duration_ms
FROM runs
GROUP BY file_name, thread, message, run
HAVING count(*) >= 3
