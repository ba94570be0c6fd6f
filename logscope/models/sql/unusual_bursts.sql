-- uses: archived_entries AS entries, bursts
WITH all_steps AS (
    SELECT file_name, thread, [class_name, class_line] AS here,
        [next_class, next_class_line] AS there,
        min(entry_time) OVER (PARTITION BY file_name, thread, burst_number) AS started_at
    FROM bursts WHERE working_ms IS NOT NULL
), steps AS (
    SELECT *, dense_rank() OVER (ORDER BY started_at::DATE DESC) > 7 AS trains FROM all_steps
), known AS (
    SELECT count(DISTINCT site) AS sites
    FROM (SELECT unnest([here, there]) AS site FROM steps WHERE trains)
), scored AS (
    SELECT *, count(*) FILTER (trains) OVER (PARTITION BY here, there) AS seen,
        count(*) FILTER (trains) OVER (PARTITION BY here) AS leaving,
        ln((leaving + (SELECT sites FROM known) + 1) / (seen + 1)) AS surprise
    FROM steps
    QUALIFY NOT trains
)
SELECT file_name, thread, started_at, count(*) AS step_count,
    count(*) FILTER (seen = 0) AS unseen_steps, avg(surprise) AS mean_surprise,
    max(surprise) AS max_surprise
FROM scored
GROUP BY ALL
