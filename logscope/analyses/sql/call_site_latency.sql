-- uses: archived_entries AS entries, gaps
SELECT class_name, class_line, count(*) AS gaps, sum(working_ms)::BIGINT AS total_ms,
    sum(working_ms) / count(*) AS mean_ms,
    list(working_ms ORDER BY working_ms)[(count(*) * 50 + 99) // 100] AS p50_ms,
    list(working_ms ORDER BY working_ms)[(count(*) * 95 + 99) // 100] AS p95_ms,
    list(working_ms ORDER BY working_ms)[(count(*) * 99 + 99) // 100] AS p99_ms,
    max(working_ms) AS max_ms,
    total_ms / nullif(sum(total_ms) OVER (), 0) AS time_share
FROM gaps
WHERE working_ms IS NOT NULL
GROUP BY class_name, class_line
