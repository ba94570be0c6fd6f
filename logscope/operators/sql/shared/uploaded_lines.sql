-- The lines of every upload, which is a log of its own.
WITH texts AS (
    SELECT upload_id, file_name,
        regexp_replace(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text
    FROM log_uploads
), pieces AS (
    SELECT *, string_split(regexp_replace(text, '\n$', ''), chr(10)) AS pieces
    FROM texts WHERE text <> ''
)
SELECT upload_id AS log, generate_subscripts(pieces, 1) AS place, file_name,
    generate_subscripts(pieces, 1) AS line_number, unnest(pieces) AS line_text
FROM pieces
