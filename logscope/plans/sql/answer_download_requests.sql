WITH folders AS (
    SELECT request_id, file_name, count(member_name) AS members,
        count(*) FILTER (ends_with(member_name, '.csv')) AS csv_members,
        min(member_name) FILTER (ends_with(member_name, '.csv')) AS first_csv
    FROM file_requests
    LEFT JOIN saved_reports ON report_name = file_name AND written_at <= requested_at
    WHERE endpoint = 'download'
    GROUP BY ALL
)
SELECT request_id,
    CASE
        WHEN members = 0 THEN 'no_folder'
        WHEN first_csv IS NULL THEN 'no_csv'
        WHEN file_text IS NULL THEN 'unreadable'
        ELSE 'ok'
    END AS status,
    member_name, CASE WHEN status = 'ok' THEN file_name || '.csv' END AS attachment_name,
    strlen(file_text) AS size_bytes, csv_members
FROM folders LEFT JOIN saved_reports ON report_name = file_name AND member_name = first_csv
