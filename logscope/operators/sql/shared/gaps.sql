-- Every entry with its position in thread order and its gap.
-- uses: timed
SELECT *,
    row_number() OVER thread_order AS turn,
    lead(entry_time) OVER thread_order AS next_time,
    lead(ms) OVER thread_order - ms AS time_diff_ms,
    CASE WHEN time_diff_ms <= 60000 THEN time_diff_ms END AS working_ms,
    lead(line_number) OVER thread_order AS next_line,
    lead(class_name) OVER thread_order AS next_class,
    lead(class_line) OVER thread_order AS next_class_line
FROM timed
WINDOW thread_order AS (PARTITION BY log, thread, ms IS NULL ORDER BY ms, place)
