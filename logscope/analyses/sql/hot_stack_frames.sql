-- uses: archived_entries AS entries, frames
SELECT frame, count(*) AS occurrences, count(DISTINCT (file_name, line_number)) AS entries,
    count(DISTINCT file_name) AS files, count(*) FILTER (nth = top_nth) AS top_entries
FROM (SELECT *, min(nth) OVER (PARTITION BY file_name, line_number) AS top_nth FROM frames)
GROUP BY frame
