-- uses: archived_entries AS entries
WITH RECURSIVE uses AS (
    SELECT account_id, ip, count(*) AS used FROM entries WHERE account_id <> '' AND ip <> ''
    GROUP BY ALL
), links AS (
    SELECT account_id AS member, min(account_id) OVER (PARTITION BY ip) AS hub FROM uses
), neighbours AS (
    SELECT member AS here, hub AS there FROM links UNION SELECT hub, member FROM links
), reach AS (
    SELECT here AS origin, here AS account_id
    FROM neighbours GROUP BY here HAVING here <= min(there)
    UNION
    SELECT origin, there FROM reach JOIN neighbours ON here = account_id WHERE there > origin
), clusters AS (
    SELECT account_id, min(origin) AS cluster_id FROM reach GROUP BY account_id
)
SELECT * FROM clusters JOIN (
    SELECT cluster_id, count(DISTINCT account_id) AS cluster_accounts,
        count(DISTINCT ip) AS cluster_ips, sum(used)::BIGINT AS cluster_entries
    FROM uses JOIN clusters USING (account_id) GROUP BY cluster_id
) USING (cluster_id)
