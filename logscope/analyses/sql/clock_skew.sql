-- uses: archived_entries AS entries, timed
WITH lags AS (
    SELECT regexp_replace(file_name, '\.[0-9]{1,9}$', '') AS host,
        epoch_us(collected_at) // 1000 - (ms - offset_minutes::BIGINT * 60000) AS lag_ms
    FROM timed LEFT JOIN zone_offsets USING (zone_name)
), hosts AS (
    SELECT host, count(*) AS entries, count(lag_ms) AS known_lags,
        count(*) FILTER (lag_ms < 0) AS early_entries, min(lag_ms) AS min_lag_ms
    FROM lags GROUP BY host
), usual AS (
    SELECT list(min_lag_ms ORDER BY min_lag_ms)[(count(min_lag_ms) + 1) // 2] AS usual_lag_ms
    FROM hosts
)
SELECT *, usual_lag_ms - min_lag_ms AS skew_ms FROM hosts, usual
