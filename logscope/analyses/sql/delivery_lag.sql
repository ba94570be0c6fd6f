-- uses: archived_entries AS entries, timed
WITH lags AS (
    SELECT service, make_timestamp(epoch_us(collected_at))::DATE AS collected_day,
        epoch_us(collected_at) // 1000 - (ms - offset_minutes::BIGINT * 60000) AS lag_ms
    FROM timed LEFT JOIN zone_offsets USING (zone_name)
)
SELECT service, collected_day, count(*) AS entries, count(*) - count(lag_ms) AS unknown_lags,
    count(*) FILTER (lag_ms > 600000) AS late_entries,
    list(lag_ms ORDER BY lag_ms)[(count(lag_ms) * 50 + 99) // 100] AS p50_lag_ms,
    list(lag_ms ORDER BY lag_ms)[(count(lag_ms) * 99 + 99) // 100] AS p99_lag_ms,
    max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY service, collected_day
