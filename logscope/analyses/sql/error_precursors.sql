-- uses: archived_entries AS entries, gaps
WITH considered AS (
    SELECT *, min(ms) FILTER (is_error) OVER (
        PARTITION BY log, thread ORDER BY turn ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING
    ) - ms <= 60000 AS precedes
    FROM gaps WHERE ms IS NOT NULL
    QUALIFY NOT is_error
), sites AS (
    SELECT class_name, class_line, count(*) AS entries, count(*) FILTER (precedes) AS before_error
    FROM considered GROUP BY ALL
)
SELECT *, before_error / entries AS error_rate,
    error_rate / nullif(sum(before_error) OVER () / sum(entries) OVER (), 0) AS lift
FROM sites
