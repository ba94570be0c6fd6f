-- uses: archived_entries AS entries, timed
SELECT file_name, line_number, entry_time,
    max(entry_time) OVER (PARTITION BY file_name ORDER BY line_number) AS latest_before,
    epoch_ms(latest_before) - ms AS behind_ms,
    ms < max(ms) OVER (PARTITION BY file_name, thread ORDER BY line_number) AS within_thread
FROM timed
QUALIFY behind_ms > 0
