-- uses: collected_lines AS lines, assembled_entries AS entries, timed
SELECT service, entry_time::DATE AS log_day, count(DISTINCT file_name) AS files,
    count(*) AS entries, count(*) FILTER (contains(message, chr(10))) AS multiline_entries,
    sum(strlen(message))::BIGINT AS message_bytes, min(entry_time) AS first_time,
    max(entry_time) AS last_time
FROM timed
GROUP BY ALL
