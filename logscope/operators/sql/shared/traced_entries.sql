-- The distinct entries of the hosts that trace their locks.
SELECT DISTINCT file_name AS log, line_number AS place, * FROM lock_entries
