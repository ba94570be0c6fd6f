-- Every header with its continuation lines.
-- uses: headers
SELECT headers.* REPLACE (message || coalesce(rest, '') AS message),
    1 + coalesce(taken, 0) AS line_count
FROM headers
LEFT JOIN (
    SELECT log, header_place AS place, count(*) AS taken,
        string_agg(chr(10) || replace(line_text, '"', ''), '' ORDER BY checked_lines.place) AS rest
    FROM checked_lines
    WHERE kind = 'continuation'
    GROUP BY log, header_place
) USING (log, place)
