-- uses: archived_entries AS entries, task_events
SELECT task_id, count(*) FILTER (begins) AS attempts,
    min(entry_time) FILTER (begins) AS began_at, max(entry_time) FILTER (NOT begins) AS ended_at,
    first(status ORDER BY ms DESC, status) FILTER (NOT begins) AS status,
    epoch_ms(ended_at) - epoch_ms(began_at) AS duration_ms,
    count(DISTINCT (file_name, thread)) AS threads
FROM task_events
WHERE ms IS NOT NULL
GROUP BY task_id
