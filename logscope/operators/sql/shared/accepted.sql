-- The uploads with a text and a plain name; `is_newest` marks the one that stands for its name.
SELECT *,
    row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
        AS is_newest
FROM log_uploads
WHERE file_text IS NOT NULL AND file_name NOT IN ('', '.', '..') AND NOT contains(file_name, '/')
