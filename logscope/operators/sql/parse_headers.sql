-- uses: collected_lines AS lines, headers
SELECT * EXCLUDE (log, place) FROM headers
