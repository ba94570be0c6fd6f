-- `entries` with their time, if it can be read, their service, and whether they are errors.
SELECT *,
    CASE WHEN regexp_full_match(ts_text, '\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d:\d{1,3}')
        THEN try_cast(
            '20' || ts_text[7:8] || '-' || ts_text[1:5] || ts_text[9:17] || '.' || ts_text[19:]
            AS TIMESTAMP
        )
    END AS entry_time,
    epoch_ms(entry_time) AS ms,
    split_part(file_name, '-', 1) AS service,
    log_level IN ('ERROR', 'FATAL') AS is_error
FROM entries
