-- `lines` with their pieces, their kind, and the place of the nearest header at or before them.
WITH split AS (
    SELECT *, string_split(line_text, ' ') AS piece, array_to_string(piece[7:], ' ') AS tail
    FROM lines
), checked AS (
    SELECT *,
        CASE
            WHEN NOT starts_with(line_text, '[') THEN NULL
            WHEN len(piece) < 7 THEN 'too_few_fields'
            WHEN piece[3] = '' OR least(length(piece[4]), length(piece[5]), length(piece[6])) < 2
                THEN 'short_field'
            WHEN instr(tail, ':') = 0 THEN 'no_colon'
            WHEN instr(tail, ':') <= 6 THEN 'early_colon'
            WHEN instr(tail, ' - ') = 0 THEN 'no_separator'
        END AS reason,
        starts_with(line_text, '[') AND reason IS NULL AS is_header
    FROM split
)
SELECT *,
    max(place) FILTER (is_header) OVER (PARTITION BY log ORDER BY place) AS header_place,
    CASE
        WHEN is_header THEN 'header'
        WHEN reason IS NOT NULL THEN 'malformed'
        WHEN header_place IS NULL THEN 'preamble'
        ELSE 'continuation'
    END AS kind
FROM checked
