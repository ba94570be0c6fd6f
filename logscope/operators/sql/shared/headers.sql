-- The fields of every header line.
-- uses: checked_lines
SELECT log, place, file_name, line_number,
    substr(piece[1], 2) || ' ' || piece[2] AS ts_text,
    substr(piece[3], 1, length(piece[3]) - 1) AS zone_name,
    substr(piece[4], 2, length(piece[4]) - 2) AS thread,
    substr(piece[5], 2, length(piece[5]) - 2) AS ip,
    substr(piece[6], 2, length(piece[6]) - 2) AS account_id,
    regexp_replace(substr(tail, 1, 5), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS log_level,
    regexp_replace(substr(split_part(tail, ':', 1), 7), '^[\x00- ]+|[\x00- ]+$', '', 'g')
        AS class_name,
    regexp_replace(
        split_part(substr(tail, instr(tail, ':') + 1), ' - ', 1), '^[\x00- ]+|[\x00- ]+$', '', 'g'
    ) AS class_line,
    replace(substr(tail, instr(tail, ' - ') + 3), '"', '') AS message
FROM checked_lines
WHERE is_header
