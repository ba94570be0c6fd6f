SELECT own.upload_id, kept.upload_id AS kept_upload_id,
    CASE
        WHEN own.upload_id = kept.upload_id THEN 'kept'
        WHEN own.file_text = kept.file_text THEN 'copy'
        ELSE 'prefix'
    END AS relation,
    strlen(kept.file_text) - strlen(own.file_text) AS extra_bytes
FROM log_uploads AS own JOIN log_uploads AS kept ON starts_with(kept.file_text, own.file_text)
WHERE own.file_text <> ''
QUALIFY row_number() OVER (PARTITION BY own.upload_id ORDER BY extra_bytes DESC, kept.upload_id) = 1
