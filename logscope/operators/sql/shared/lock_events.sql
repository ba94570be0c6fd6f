-- Timed acquisitions and releases. An acquisition that pairs up has the turn and time of its release.
-- uses: gaps
WITH events AS (
    SELECT *, split_part(message, ' ', 2) AS lock_name, ends_with(message, 'acquired') AS acquires
    FROM gaps
    WHERE ms IS NOT NULL AND regexp_full_match(message, 'lock [A-Za-z0-9-]+ (acquired|released)')
)
SELECT *, acquires AND NOT lead(acquires) OVER turns AS is_hold,
    lead(turn) OVER turns AS release_turn, lead(ms) OVER turns AS release_ms
FROM events
WINDOW turns AS (PARTITION BY file_name, thread, lock_name ORDER BY turn)
