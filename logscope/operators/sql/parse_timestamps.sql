-- uses: archived_entries AS entries, timed
SELECT file_name, line_number, ts_text, entry_time FROM timed
