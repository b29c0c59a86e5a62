WITH visits AS (
    SELECT host_lower AS name, uid, id_orig_h, true AS plain
    FROM http WHERE id_resp_p = '80' AND host NOT IN (FROM missing)
    UNION ALL
    SELECT server_name_lower, uid, id_orig_h, false FROM ssl WHERE server_name NOT IN (FROM missing)
)
SELECT regexp_replace(regexp_replace(name, ':[0-9]+$', ''), '\.$', '') AS site,
    count(DISTINCT uid) FILTER (plain) AS plaintext_connections,
    count(DISTINCT id_orig_h) FILTER (plain AND id_orig_h NOT IN (FROM missing))
        AS plaintext_clients,
    count(DISTINCT uid) FILTER (NOT plain) AS tls_connections,
    plaintext_connections / (plaintext_connections + tls_connections) AS plaintext_share
FROM visits
GROUP BY site
HAVING bool_or(plain)
