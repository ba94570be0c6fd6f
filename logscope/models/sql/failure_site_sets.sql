-- uses: archived_entries AS entries, bursts
WITH RECURSIVE outcomes AS MATERIALIZED (
    SELECT row_number() OVER () AS burst, bool_or(is_error) AS failed,
        list(DISTINCT class_name || ':' || class_line) FILTER (NOT is_error) AS items
    FROM bursts GROUP BY file_name, thread, burst_number
), members AS MATERIALIZED (
    SELECT burst, failed, unnest(items) AS item FROM outcomes
), subsets AS (
    SELECT burst, failed, [item] AS chosen FROM members
    UNION ALL
    SELECT burst, subsets.failed, list_append(chosen, item)
    FROM subsets JOIN members USING (burst)
    WHERE len(chosen) < 3 AND item > chosen[-1]
)
SELECT array_to_string(chosen, ' | ') AS sites, len(chosen)::INTEGER AS set_size,
    count(*) AS bursts, count(*) FILTER (failed) AS failed_bursts,
    failed_bursts / count(*) AS confidence,
    confidence / (SELECT count(*) FILTER (failed) / count(*) FROM outcomes) AS lift
FROM subsets
GROUP BY chosen
HAVING failed_bursts >= 5 AND failed_bursts * 50 >= (SELECT count(*) FILTER (failed) FROM outcomes)
