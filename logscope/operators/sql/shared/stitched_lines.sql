-- The collected lines, with the rotated files of a log placed one after the other.
WITH named AS (
    SELECT DISTINCT file_name, line_number, line_text,
        regexp_replace(file_name, '\.[0-9]{1,9}$', '') AS log,
        coalesce(try_cast(regexp_extract(file_name, '\.([0-9]{1,9})$', 1) AS INTEGER), 0) AS age
    FROM log_lines
)
SELECT log, row_number() OVER (PARTITION BY log ORDER BY age DESC, file_name, line_number) AS place,
    file_name, line_number, line_text
FROM named
