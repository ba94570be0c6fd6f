-- uses: archived_entries AS entries, frames
WITH RECURSIVE traces AS (
    SELECT array_to_string(members, ' ') AS signature, members, count(*) AS entries
    FROM (
        SELECT list_sort(list(DISTINCT frame)) AS members FROM frames
        GROUP BY file_name, line_number
    )
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.signature AS here, b.signature AS there
    FROM traces AS a JOIN traces AS b
        ON 9 * len(list_intersect(a.members, b.members)) >= 4 * (len(a.members) + len(b.members))
), reach AS (
    SELECT signature, signature AS relative FROM traces
    UNION
    SELECT signature, there FROM reach JOIN links ON here = relative
)
SELECT signature, entries, family, count(*) OVER (PARTITION BY family) AS family_traces,
    (sum(entries) OVER (PARTITION BY family))::BIGINT AS family_entries
FROM traces
JOIN (SELECT signature, min(relative) AS family FROM reach GROUP BY ALL) USING (signature)
