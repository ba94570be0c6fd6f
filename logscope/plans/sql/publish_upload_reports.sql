-- uses: accepted, uploaded_lines AS lines, assembled_entries AS entries, gaps
WITH published AS (
    SELECT regexp_replace(file_name, '\.[^.]*$', '') AS report_name, request_id, upload_id, file_name
    FROM file_requests JOIN accepted USING (file_name)
    WHERE endpoint = 'process' AND uploaded_at <= requested_at
    QUALIFY row_number() OVER (
        PARTITION BY report_name
        ORDER BY requested_at DESC, request_id DESC, uploaded_at DESC, upload_id DESC
    ) = 1
)
SELECT published.*, line_number, time_diff_ms, ts_text, thread, account_id, log_level, class_name,
    class_line, message
FROM published LEFT JOIN gaps ON log = upload_id
