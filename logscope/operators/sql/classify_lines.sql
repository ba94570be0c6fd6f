-- uses: collected_lines AS lines, checked_lines
SELECT file_name, line_number, kind, CASE WHEN reason IS NULL THEN header_place END AS entry_line
FROM checked_lines
