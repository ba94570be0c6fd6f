-- uses: traced_entries AS entries, lock_events
WITH nestings AS (
    SELECT service, file_name, thread, held.lock_name AS first, taken.lock_name AS second,
        taken.class_name || ':' || taken.class_line AS site
    FROM lock_events AS held JOIN lock_events AS taken USING (service, file_name, thread)
    WHERE held.is_hold AND taken.acquires AND first <> second
        AND taken.turn BETWEEN held.turn AND held.release_turn
), sites AS (
    SELECT service, first, second, site, count(*) AS n FROM nestings GROUP BY ALL
), orders AS (
    SELECT service, first, second, sum(n)::BIGINT AS total, min((-n, site))[2] AS commonest
    FROM sites GROUP BY ALL
), threads AS (
    SELECT DISTINCT * EXCLUDE (site) FROM nestings
), risks AS (
    SELECT service, a.first, a.second, count(DISTINCT file_name) AS files
    FROM threads AS a JOIN threads AS b USING (service, file_name)
    WHERE a.first = b.second AND a.second = b.first AND a.thread <> b.thread
    GROUP BY ALL
)
SELECT a.service, a.first AS lock_a, a.second AS lock_b, a.total AS a_then_b, b.total AS b_then_a,
    a.commonest AS a_then_b_site, b.commonest AS b_then_a_site, coalesce(files, 0) AS files_at_risk
FROM orders AS a
LEFT JOIN risks USING (service, first, second)
JOIN orders AS b ON a.service = b.service AND a.first = b.second AND a.second = b.first
WHERE a.first < a.second
