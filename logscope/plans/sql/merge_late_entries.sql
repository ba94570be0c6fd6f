-- Every gap is computed afresh as of every week.
-- uses: archived_entries AS entries, timed
WITH loaded AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(collected_at)))::DATE AS loaded_week
    FROM timed
), states AS (
    SELECT file_name, line_number, thread, loaded_week, as_of,
        lead(ms) OVER (PARTITION BY as_of, file_name, thread ORDER BY ms, line_number) - ms AS gap
    FROM loaded JOIN (SELECT DISTINCT loaded_week AS as_of FROM loaded) ON as_of >= loaded_week
), changes AS (
    SELECT *, gap IS DISTINCT FROM
        lag(gap, 1, gap) OVER (PARTITION BY file_name, line_number ORDER BY as_of) AS changed
    FROM states
)
SELECT file_name, line_number, thread, last(gap ORDER BY as_of) AS time_diff_ms,
    first(gap ORDER BY as_of) AS first_time_diff_ms, loaded_week,
    max(as_of) FILTER (changed) AS changed_week
FROM changes
GROUP BY ALL
