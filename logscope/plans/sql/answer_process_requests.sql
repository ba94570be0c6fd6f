-- uses: accepted, uploaded_lines AS lines, findings
SELECT request_id, request.file_name, upload_id, upload_id IS NOT NULL AS succeeded,
    coalesce(line_count, 0) AS line_count, max_thread_execution, most_frequent_message,
    max_thread_stop_time, regexp_replace(accepted.file_name, '\.[^.]*$', '') AS report_name,
    CASE
        WHEN succeeded THEN 'Log file processed successfully.'
        WHEN request.file_name IS NULL THEN 'Error processing log file: no file name was given'
        ELSE 'Error processing log file: nothing had been uploaded as '
            || '''' || request.file_name || ''''
    END AS status_message
FROM file_requests AS request
LEFT JOIN accepted ON accepted.file_name = request.file_name AND uploaded_at <= requested_at
LEFT JOIN findings ON log = upload_id
WHERE endpoint = 'process'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
