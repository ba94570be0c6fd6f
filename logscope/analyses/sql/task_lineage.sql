-- uses: archived_entries AS entries, lineage
SELECT task_id, parent_id, root_id, depth,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS tree_tasks
FROM lineage
