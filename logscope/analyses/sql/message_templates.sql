-- uses: archived_entries AS entries, templated
SELECT template, count(*) AS entries, count(DISTINCT headline) AS variants,
    count(DISTINCT file_name) AS files, sum(strlen(message))::BIGINT AS message_bytes,
    min(headline) AS example, row_number() OVER (ORDER BY count(*) DESC, template) AS frequency_rank
FROM templated
GROUP BY template
