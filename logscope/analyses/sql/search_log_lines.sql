-- uses: collected_lines AS lines, headers
WITH marked AS (
    SELECT *, contains(translate(line_text, 'POLDRAINE', 'poldraine'), 'pooldrained') AS is_hit
    FROM checked_lines
    QUALIFY bool_or(is_hit) OVER (
        PARTITION BY log ORDER BY line_number RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING
    )
)
SELECT marked.file_name, marked.line_number, line_text, is_hit, header_place AS header_line, thread
FROM marked LEFT JOIN headers ON headers.log = marked.log AND headers.place = header_place
