-- uses: archived_entries AS entries, gaps
WITH costliest AS (
    SELECT account_id, class_name AS top_class, sum(working_ms)::BIGINT AS top_class_ms
    FROM gaps WHERE working_ms IS NOT NULL GROUP BY account_id, class_name
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY top_class_ms DESC, class_name) = 1
)
SELECT account_id, count(*) AS entries, count(*) FILTER (is_error) AS errors,
    count(DISTINCT file_name) AS files, coalesce(sum(working_ms), 0)::BIGINT AS busy_ms,
    top_class, top_class_ms
FROM gaps LEFT JOIN costliest USING (account_id)
WHERE account_id <> ''
GROUP BY account_id, top_class, top_class_ms
