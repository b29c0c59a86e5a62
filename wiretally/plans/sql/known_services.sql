WITH offered AS (
    SELECT *, [s FOR s IN split(service, ',') IF s NOT IN ('', '-', '(empty)')] AS services
    FROM conn
    WHERE t IS NOT NULL AND conn_state = 'SF' AND local_resp = 'T' AND port IS NOT NULL
        AND id_resp_h NOT IN (FROM missing) AND proto NOT IN (FROM missing)
)
SELECT id_resp_h AS host, port, proto, item AS service,
    make_timestamp(min(t)) AS first_seen, make_timestamp(max(t)) AS last_seen,
    count(DISTINCT id_orig_h) FILTER (id_orig_h NOT IN (FROM missing)) AS clients
FROM (SELECT *, unnest(if(len(services) > 0, services, ['unknown'])) AS item FROM offered)
GROUP BY id_resp_h, port, proto, item
