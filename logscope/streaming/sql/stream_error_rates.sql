-- uses: archived_entries AS entries, timed
SELECT service, date_trunc('minute', entry_time) - to_minutes(age) AS window_start,
    count(*) AS entries, count(*) FILTER (log_level = 'WARN') AS warnings,
    count(*) FILTER (is_error) AS errors, errors / count(*) AS error_rate
FROM (SELECT *, unnest(range(5)) AS age FROM timed WHERE ms IS NOT NULL)
GROUP BY service, window_start
