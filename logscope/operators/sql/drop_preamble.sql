-- uses: collected_lines AS lines, checked_lines
SELECT file_name, line_number, line_text FROM checked_lines WHERE header_place IS NOT NULL
