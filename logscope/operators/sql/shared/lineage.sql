-- Every task that began, with the `chain` of ids up to its root, or null if it runs in a ring.
-- uses: task_events
WITH RECURSIVE tasks AS (
    SELECT task_id, min(parent_id) AS parent_id FROM task_events WHERE begins GROUP BY task_id
), walk AS (
    SELECT task_id, [task_id] AS chain, parent_id AS above FROM tasks
    UNION ALL
    SELECT walk.task_id, list_append(chain, above), tasks.parent_id
    FROM walk LEFT JOIN tasks ON tasks.task_id = above
    WHERE above IS NOT NULL AND NOT list_contains(chain, above)
)
SELECT task_id, parent_id, chain, chain[-1] AS root_id, len(chain) - 1 AS depth
FROM tasks LEFT JOIN (SELECT * FROM walk WHERE above IS NULL) USING (task_id)
