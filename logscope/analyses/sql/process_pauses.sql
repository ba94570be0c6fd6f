-- uses: archived_entries AS entries, gaps
WITH silences AS (
    SELECT file_name, entry_time AS paused_at,
        lead(entry_time) OVER (PARTITION BY file_name ORDER BY entry_time) AS resumed_at,
        epoch_ms(resumed_at) - epoch_ms(paused_at) AS pause_ms
    FROM (SELECT DISTINCT file_name, entry_time FROM timed)
    QUALIFY pause_ms >= 2000
)
SELECT file_name, paused_at, resumed_at, pause_ms, count(DISTINCT thread) AS held_threads
FROM silences JOIN gaps USING (file_name)
WHERE working_ms >= 2000 AND entry_time <= paused_at AND next_time >= resumed_at
GROUP BY ALL
HAVING held_threads >= 2
