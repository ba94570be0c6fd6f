-- uses: archived_entries AS entries, timed
WITH placed AS (
    SELECT *, ms - offset_minutes::BIGINT * 60000 AS utc_ms
    FROM timed LEFT JOIN zone_offsets USING (zone_name)
)
SELECT file_name, line_number, service, make_timestamp(utc_ms * 1000) AS utc_time,
    CASE WHEN utc_ms IS NOT NULL
        THEN row_number() OVER (PARTITION BY service ORDER BY utc_ms, file_name, line_number)
    END AS sequence_number,
    lead(utc_ms) OVER (PARTITION BY file_name, thread ORDER BY utc_ms, line_number) - utc_ms
        AS utc_gap_ms
FROM placed
