-- Every frame line of every error, with its place in the message.
-- uses: timed
SELECT file_name, line_number, nth, regexp_extract(line, '^[ \t]+at ([^ (]+)\(', 1) AS frame
FROM (
    SELECT file_name, line_number, unnest(parts) AS line, generate_subscripts(parts, 1) AS nth
    FROM (SELECT *, string_split(message, chr(10)) AS parts FROM timed WHERE is_error)
)
WHERE nth > 1 AND frame <> ''
