-- The entries that begin or end a task, timed or not.
-- uses: timed
SELECT *, starts_with(message, 'begin') AS begins,
    regexp_extract(message, 'task=(\w+)', 1) AS task_id,
    nullif(regexp_extract(message, 'parent=(\w+)', 1), '') AS parent_id,
    nullif(regexp_extract(message, 'status=(\w+)', 1), '') AS status
FROM timed
WHERE regexp_full_match(message, 'begin task=[A-Za-z0-9]+( parent=[A-Za-z0-9]+)?')
    OR regexp_full_match(message, 'end task=[A-Za-z0-9]+ status=[A-Za-z0-9]+')
