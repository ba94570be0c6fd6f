-- uses: archived_entries AS entries, timed
WITH chains AS (
    SELECT *, list_filter(
        list_transform(
            string_split(message, chr(10))[2:],
            lambda line: regexp_extract(
                line, '^(?:Caused by: )?([A-Za-z0-9_$.]*(?:Exception|Error))(?::|$)', 1
            )
        ),
        lambda type: type <> ''
    ) AS chain
    FROM timed
)
SELECT service, chain[1] AS thrown_type, chain[-1] AS root_type, count(*) AS entries,
    count(DISTINCT nullif(account_id, '')) AS accounts, max(len(chain)) AS max_chain,
    min(entry_time) AS first_seen, max(entry_time) AS last_seen
FROM chains
WHERE len(chain) > 0
GROUP BY ALL
