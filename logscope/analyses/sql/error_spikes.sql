-- uses: archived_entries AS entries, timed
WITH hours AS (
    SELECT service, date_trunc('hour', entry_time) AS hour_start, count(*) AS entries,
        count(*) FILTER (is_error) AS errors
    FROM timed WHERE ms IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(errors) OVER (
        PARTITION BY service ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ), 0) AS earlier
    FROM hours
)
SELECT * EXCLUDE (earlier), earlier / 24 AS baseline, errors >= 5 AND errors * 8 > earlier AS spike
FROM compared
