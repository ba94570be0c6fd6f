-- uses: archived_entries AS entries, task_events
SELECT opening.file_name, opening.line_number, opening.task_id, opening.thread,
    opening.entry_time AS began_at, min(closing.entry_time) AS ended_at
FROM task_events AS opening
LEFT JOIN task_events AS closing
    ON closing.task_id = opening.task_id AND NOT closing.begins AND closing.ms >= opening.ms
WHERE opening.begins AND opening.ms IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING coalesce(min(closing.ms - opening.ms) > 30000, true)
