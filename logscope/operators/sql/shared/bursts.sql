-- The timed entries with the number of their burst.
-- uses: gaps
SELECT *,
    1 + count(*) FILTER (time_diff_ms > 60000) OVER (
        PARTITION BY log, thread ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS burst_number
FROM gaps
WHERE ms IS NOT NULL
