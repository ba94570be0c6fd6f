-- uses: archived_entries AS entries, gaps
SELECT class_name AS from_class, class_line AS from_line, next_class AS to_class,
    next_class_line AS to_line, count(*) AS transitions, sum(working_ms)::BIGINT AS total_ms,
    max(working_ms) AS max_ms,
    count(*) / sum(count(*)) OVER (PARTITION BY class_name, class_line) AS share
FROM gaps
WHERE working_ms IS NOT NULL
GROUP BY class_name, class_line, next_class, next_class_line
