-- uses: collected_lines AS lines, assembled_entries
SELECT * EXCLUDE (log, place) FROM assembled_entries
