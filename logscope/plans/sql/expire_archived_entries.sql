-- uses: archived_entries AS entries, gaps
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(collected_at))::DATE AS collected_day FROM gaps
), judged AS (
    SELECT *, NOT is_error AND max(collected_day) OVER () - collected_day >= 14 AS expired FROM dated
)
SELECT service, collected_day,
    count(*) FILTER (NOT expired) AS kept_entries, count(*) FILTER (expired) AS expired_entries,
    coalesce(sum(working_ms) FILTER (NOT expired), 0)::BIGINT AS kept_busy_ms,
    coalesce(sum(working_ms) FILTER (expired), 0)::BIGINT AS expired_busy_ms,
    coalesce(sum(strlen(message)) FILTER (expired), 0)::BIGINT AS freed_bytes
FROM judged
GROUP BY ALL
