-- uses: archived_entries AS entries, timed
SELECT service,
    (row_number() OVER (PARTITION BY service ORDER BY count(*) DESC, message))::INTEGER
        AS message_rank,
    message, count(*) AS message_count
FROM timed
GROUP BY service, message
QUALIFY message_rank <= 10
