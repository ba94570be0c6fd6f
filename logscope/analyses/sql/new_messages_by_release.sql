-- uses: archived_entries AS entries, templated
WITH templates AS (
    SELECT service, template, min(entry_time) AS first_seen, count(*) AS entries,
        count(*) FILTER (is_error) AS errors,
        min(min(entry_time)) OVER (PARTITION BY service) AS service_first_seen
    FROM templated WHERE ms IS NOT NULL GROUP BY service, template
)
SELECT service, template, deployment_id, release_tag, first_seen, entries, errors
FROM templates JOIN deployments USING (service)
WHERE epoch_us(deployed_at) <= epoch_us(first_seen)
QUALIFY epoch_us(service_first_seen) < epoch_us(deployed_at) AND row_number() OVER (
    PARTITION BY service, template ORDER BY deployed_at DESC, deployment_id DESC
) = 1
