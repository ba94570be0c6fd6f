-- uses: archived_entries AS entries, lineage
WITH weights AS (
    SELECT task_id AS step_id,
        greatest(max(ms) FILTER (NOT begins) - min(ms) FILTER (begins), 0) AS weight
    FROM task_events GROUP BY task_id
), paths AS (
    SELECT root_id, task_id, depth, sum(weight)::BIGINT AS cost,
        max(weight) FILTER (step_id = task_id) AS own_weight
    FROM (SELECT *, unnest(chain) AS step_id FROM lineage) JOIN weights USING (step_id)
    GROUP BY root_id, task_id, depth
)
SELECT root_id, task_id AS last_task_id, cost AS path_ms, depth AS path_steps,
    (sum(own_weight) OVER (PARTITION BY root_id))::BIGINT AS tree_ms
FROM paths
QUALIFY row_number() OVER (PARTITION BY root_id ORDER BY cost DESC, task_id) = 1
