SELECT id_orig_h, make_timestamp(t // 900000000 * 900000000) AS period_start,
    count(DISTINCT (id_resp_h, port)) AS targets,
    count(DISTINCT id_resp_h) AS hosts, count(DISTINCT port) AS ports,
    if(hosts > ports, 'address_scan', 'port_scan') AS kind
FROM conn
WHERE t IS NOT NULL AND proto = 'tcp' AND conn_state IN ('S0', 'REJ') AND port IS NOT NULL
    AND id_orig_h NOT IN (FROM missing) AND id_resp_h NOT IN (FROM missing)
GROUP BY id_orig_h, period_start
HAVING targets >= 20
