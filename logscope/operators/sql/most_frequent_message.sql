-- uses: archived_entries AS entries
SELECT file_name, message, count(*) AS message_count,
    (sum(count(*)) OVER (PARTITION BY message))::BIGINT AS overall_count,
    count(*) OVER (PARTITION BY message) AS overall_files
FROM entries
GROUP BY file_name, message
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY message_count DESC, message) = 1
