-- uses: archived_entries AS entries, gaps
WITH working AS (
    SELECT * FROM gaps WHERE working_ms IS NOT NULL
), medians AS (
    SELECT class_name, class_line, list_sort(list(working_ms))[(count(*) + 1) // 2] AS median_ms
    FROM working GROUP BY class_name, class_line HAVING count(*) >= 20
), spreads AS (
    SELECT class_name, class_line, median_ms,
        list_sort(list(abs(working_ms - median_ms)))[(count(*) + 1) // 2] AS mad_ms
    FROM working JOIN medians USING (class_name, class_line)
    GROUP BY class_name, class_line, median_ms
)
SELECT file_name, line_number, class_name, class_line, time_diff_ms, median_ms, mad_ms,
    (time_diff_ms - median_ms) / greatest(mad_ms, 1) AS score
FROM working JOIN spreads USING (class_name, class_line)
WHERE score > 10
