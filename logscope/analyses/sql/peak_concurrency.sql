-- uses: archived_entries AS entries, bursts
WITH spans AS (
    SELECT file_name, min(ms) AS first_ms, max(ms) AS last_ms
    FROM bursts GROUP BY file_name, thread, burst_number
), instants AS (
    SELECT DISTINCT file_name, unnest([first_ms, last_ms]) AS ms FROM spans
), counted AS (
    SELECT file_name, ms, count(*) AS active, count(*) FILTER (last_ms > ms) AS going_on,
        lead(ms) OVER (PARTITION BY file_name ORDER BY ms) - ms AS length_ms
    FROM instants JOIN spans USING (file_name)
    WHERE ms BETWEEN first_ms AND last_ms
    GROUP BY file_name, ms
)
SELECT file_name, max(active) AS peak_threads,
    make_timestamp(first(ms ORDER BY active DESC, ms) * 1000) AS peak_at,
    coalesce(sum(length_ms) FILTER (going_on >= 1), 0)::BIGINT AS active_ms,
    coalesce(sum(length_ms) FILTER (going_on >= 2), 0)::BIGINT AS parallel_ms
FROM counted
GROUP BY file_name
