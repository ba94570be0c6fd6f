WITH RECURSIVE waits AS (
    SELECT DISTINCT regexp_extract(message, '^task=(\w+)', 1) AS waiter,
        regexp_extract(message, '(\w+)$', 1) AS awaited
    FROM log_entries
    WHERE regexp_full_match(message, 'task=[A-Za-z0-9]+ waits for task=[A-Za-z0-9]+')
), reach AS (
    SELECT waiter, awaited FROM waits
    UNION
    SELECT reach.waiter, waits.awaited FROM reach JOIN waits ON waits.waiter = reach.awaited
), rings AS (
    SELECT there.waiter AS task_id, min(there.awaited) AS group_id, count(*) AS group_size
    FROM reach AS there
    JOIN reach AS back ON back.waiter = there.awaited AND back.awaited = there.waiter
    GROUP BY there.waiter
)
SELECT task_id,
    CASE
        WHEN group_id IS NOT NULL THEN 'deadlocked'
        WHEN task_id IN (SELECT waiter FROM reach JOIN rings ON awaited = rings.task_id)
            THEN 'blocked'
        ELSE 'clear'
    END AS state,
    group_id, group_size
FROM (SELECT DISTINCT unnest([waiter, awaited]) AS task_id FROM waits)
LEFT JOIN rings USING (task_id)
