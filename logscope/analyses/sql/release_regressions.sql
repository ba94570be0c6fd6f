-- uses: archived_entries AS entries, gaps
WITH releases AS (
    SELECT *, epoch_us(deployed_at) AS live_us,
        lag(deployment_id) OVER (PARTITION BY service ORDER BY deployed_at) AS previous_id
    FROM (
        SELECT * FROM deployments
        QUALIFY deployment_id = max(deployment_id) OVER (PARTITION BY service, deployed_at)
    )
), medians AS (
    SELECT deployment_id, class_name, class_line, count(*) AS size,
        list_sort(list(working_ms))[(count(*) + 1) // 2] AS median_ms
    FROM gaps ASOF JOIN releases ON gaps.service = releases.service AND ms * 1000 >= live_us
    WHERE working_ms IS NOT NULL
    GROUP BY deployment_id, class_name, class_line
)
SELECT later.deployment_id, later.class_name, later.class_line, service, release_tag,
    earlier.size AS gaps_before, later.size AS gaps_after,
    earlier.median_ms AS median_before_ms, later.median_ms AS median_after_ms,
    least(earlier.size, later.size) >= 5 AND later.median_ms > 2 * earlier.median_ms AS regressed
FROM medians AS later
JOIN releases USING (deployment_id)
JOIN medians AS earlier
    ON earlier.deployment_id = previous_id
    AND earlier.class_name = later.class_name AND earlier.class_line = later.class_line
