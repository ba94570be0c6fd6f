-- uses: archived_entries AS entries, gaps
WITH depths AS (
    SELECT *, unnest(generate_series(1, len(string_split(class_name, '.'))))::INTEGER AS depth
    FROM gaps WHERE working_ms IS NOT NULL
), nodes AS (
    SELECT *, array_to_string(string_split(class_name, '.')[1:depth], '.') AS node FROM depths
)
SELECT service, node, depth, count(*) AS gaps, sum(working_ms)::BIGINT AS total_ms,
    coalesce(sum(working_ms) FILTER (class_name = node), 0)::BIGINT AS self_ms
FROM nodes
GROUP BY service, node, depth
