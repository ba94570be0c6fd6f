-- The sketch only nominates candidates, so the counts that come out are exact.
-- uses: archived_entries AS entries
SELECT message, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_entries
FROM entries
GROUP BY message
QUALIFY estimated_count * 500 >= total_entries
