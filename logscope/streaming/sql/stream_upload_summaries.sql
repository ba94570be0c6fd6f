-- uses: accepted, uploaded_lines AS lines, findings
SELECT upload_id, file_name, coalesce(line_count, 0) AS line_count,
    coalesce(malformed_lines, 0) AS malformed_lines, max_thread_execution, most_frequent_message,
    max_thread_stop_time
FROM accepted LEFT JOIN findings ON log = upload_id
