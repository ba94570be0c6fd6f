-- uses: archived_entries AS entries, timed
WITH counted AS (
    SELECT ip, entry_time,
        count(*) OVER (PARTITION BY ip ORDER BY ms RANGE 59999 PRECEDING) AS recent
    FROM timed WHERE ms IS NOT NULL AND ip <> ''
)
SELECT ip, count(*) AS entries, max(recent) AS peak_entries,
    first(entry_time ORDER BY recent DESC, entry_time) AS peak_at
FROM counted
GROUP BY ip
