-- uses: archived_entries AS entries, gaps
SELECT (3 - grouping(service) - grouping(log_day) - grouping(log_level))::INTEGER AS depth,
    service, log_day, log_level, count(*) AS entries,
    count(DISTINCT (file_name, thread)) AS threads, sum(strlen(message))::BIGINT AS message_bytes,
    coalesce(sum(working_ms), 0)::BIGINT AS busy_ms
FROM (SELECT *, entry_time::DATE AS log_day FROM gaps)
GROUP BY ROLLUP (service, log_day, log_level)
HAVING count(*) > 0
