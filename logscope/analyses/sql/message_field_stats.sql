-- uses: archived_entries AS entries, templated
WITH pieces AS (
    SELECT service, entry_time::DATE AS log_day, unnest(string_split(headline, ' ')) AS piece
    FROM templated
), fields AS (
    SELECT *, split_part(piece, '=', 1) AS field_name,
        try_cast(split_part(piece, '=', 2) AS BIGINT) AS reading
    FROM pieces WHERE regexp_full_match(piece, '[A-Za-z_]+=[0-9]{1,9}')
)
SELECT service, log_day, field_name, count(*) AS readings, min(reading) AS min_value,
    max(reading) AS max_value, sum(reading)::BIGINT AS total_value,
    sum(reading) / count(*) AS mean_value
FROM fields
GROUP BY service, log_day, field_name
