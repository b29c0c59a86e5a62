WITH named AS (
    SELECT uid, query_lower AS name FROM dns WHERE query NOT IN (FROM missing)
    UNION SELECT uid, host_lower FROM http WHERE host NOT IN (FROM missing)
    UNION SELECT uid, server_name_lower FROM ssl WHERE server_name NOT IN (FROM missing)
)
SELECT uid, make_timestamp(min(t)) AS started_at,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM dns_log) r WHERE r.uid = c.uid) AS dns_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM http_log) r WHERE r.uid = c.uid) AS http_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM ssl_log) r WHERE r.uid = c.uid) AS ssl_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM ssh_log) r WHERE r.uid = c.uid) AS ssh_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM files_log) r WHERE r.uid = c.uid) AS file_rows,
    coalesce((SELECT list(name ORDER BY name) FROM named WHERE named.uid = c.uid), []) AS names
FROM conn c
WHERE uid NOT IN (FROM missing)
GROUP BY uid
