-- uses: archived_entries AS entries, gaps
WITH threads AS (
    SELECT file_name, thread, coalesce(sum(working_ms), 0)::BIGINT AS busy_ms,
        sum(time_diff_ms)::BIGINT - busy_ms AS idle_ms
    FROM gaps WHERE time_diff_ms IS NOT NULL GROUP BY file_name, thread
)
SELECT *, busy_ms / nullif(sum(busy_ms) OVER (PARTITION BY file_name), 0) AS busy_share,
    row_number() OVER (PARTITION BY file_name ORDER BY busy_ms DESC, thread) AS busy_rank,
    row_number() OVER (PARTITION BY file_name ORDER BY busy_ms + idle_ms DESC, thread) AS total_rank
FROM threads
