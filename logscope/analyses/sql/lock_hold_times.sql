-- uses: archived_entries AS entries, timed
WITH events AS (
    SELECT *, split_part(message, ' ', 2) AS lock_name, ends_with(message, 'acquired') AS acquires
    FROM timed
    WHERE ms IS NOT NULL AND regexp_full_match(message, 'lock [A-Za-z0-9-]+ (acquired|released)')
), paired AS (
    SELECT *, lag(acquires, 1, false) OVER turns AS follows_acquisition,
        CASE WHEN acquires AND NOT lead(acquires) OVER turns THEN lead(ms) OVER turns - ms END
            AS hold_ms
    FROM events
    WINDOW turns AS (PARTITION BY file_name, thread, lock_name ORDER BY ms, line_number)
)
SELECT service, lock_name, count(hold_ms) AS holds,
    count(*) FILTER (acquires AND hold_ms IS NULL) AS unreleased,
    count(*) FILTER (NOT acquires AND NOT follows_acquisition) AS stray_releases,
    sum(hold_ms)::BIGINT AS total_hold_ms, max(hold_ms) AS max_hold_ms
FROM paired
GROUP BY ALL
