-- uses: archived_entries AS entries, gaps
WITH divided AS (
    SELECT *, date_trunc('hour', entry_time) AS own_hour,
        least(working_ms, 3600000 - ms % 3600000) AS own_ms
    FROM gaps WHERE working_ms IS NOT NULL
), stretches AS (
    SELECT service, file_name, thread, own_hour AS hour_start, own_ms AS ms FROM divided
    UNION ALL
    SELECT service, file_name, thread, own_hour + INTERVAL 1 HOUR, working_ms - own_ms FROM divided
), threads AS (
    SELECT service, file_name, thread, hour_start, sum(ms) AS ms
    FROM stretches WHERE ms > 0 GROUP BY ALL
)
SELECT service, regexp_replace(thread, '[0-9]+$', '') AS pool, hour_start,
    sum(ms)::BIGINT AS busy_ms, count(*) AS busy_threads, max(ms)::BIGINT AS busiest_thread_ms
FROM threads
GROUP BY ALL
