-- The distinct entries of the archive.
SELECT DISTINCT file_name AS log, line_number AS place, * FROM log_entries
