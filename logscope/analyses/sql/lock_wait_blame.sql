-- uses: traced_entries AS entries, lock_events
WITH followed AS (
    SELECT *, split_part(message, ' ', 2) AS lock_name,
        lead(message) OVER (PARTITION BY file_name, thread ORDER BY turn) AS answer
    FROM gaps WHERE ms IS NOT NULL
), waits AS (
    SELECT *, ends_with(answer, 'refused') AS refused FROM followed
    WHERE regexp_full_match(message, 'lock [A-Za-z0-9-]+ requested')
        AND answer IN ('lock ' || lock_name || ' acquired', 'lock ' || lock_name || ' refused')
), blocks AS (
    SELECT service, lock_name, held.class_name AS holder_class, held.class_line AS holder_line,
        (file_name, held.line_number) AS hold, (file_name, waits.line_number) AS wait, refused,
        least(release_ms, waits.ms + waits.time_diff_ms) - greatest(held.ms, waits.ms) AS overlap
    FROM lock_events AS held JOIN waits USING (service, file_name, lock_name)
    WHERE is_hold AND held.thread <> waits.thread AND overlap > 0
)
SELECT service, lock_name, holder_class, holder_line, sum(overlap)::BIGINT AS blocked_ms,
    max(overlap) AS max_blocked_ms, count(DISTINCT hold) AS blocking_holds,
    count(DISTINCT wait) AS waits, count(DISTINCT wait) FILTER (refused) AS refused_waits
FROM blocks
GROUP BY ALL
