-- uses: collected_lines AS lines, checked_lines
SELECT file_name, line_number, line_text, reason FROM checked_lines WHERE reason IS NOT NULL
