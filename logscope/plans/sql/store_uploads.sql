-- uses: accepted
SELECT upload_id, upload.file_name,
    CASE is_newest WHEN true THEN 'stored' WHEN false THEN 'replaced' ELSE 'refused' END AS outcome,
    strlen(upload.file_text) AS size_bytes, sha256(upload.file_text) AS sha256
FROM log_uploads AS upload LEFT JOIN accepted USING (upload_id)
