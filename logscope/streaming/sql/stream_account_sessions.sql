-- uses: archived_entries AS entries, timed
WITH placed AS (
    SELECT *, entry_time - to_minutes(offset_minutes) AS true_time
    FROM timed JOIN zone_offsets USING (zone_name)
    WHERE ms IS NOT NULL AND account_id <> ''
), paused AS (
    SELECT *, epoch_ms(true_time) - lag(epoch_ms(true_time)) OVER (
        PARTITION BY account_id ORDER BY true_time
    ) > 1800000 AS opens
    FROM placed
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY true_time) AS visit
    FROM paused
)
SELECT account_id, min(true_time) AS started_at, max(true_time) AS ended_at, count(*) AS entries,
    count(*) FILTER (is_error) AS errors, count(DISTINCT file_name) AS files
FROM numbered
GROUP BY account_id, visit
