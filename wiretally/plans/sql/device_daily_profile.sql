WITH days AS (
    SELECT t // 86400000000 AS number, id_orig_h AS host, count(*) AS connections,
        coalesce(sum(sent), 0)::BIGINT AS sent_bytes,
        coalesce(sum(received), 0)::BIGINT AS received_bytes,
        count(DISTINCT id_resp_h) FILTER (id_resp_h NOT IN (FROM missing)) AS peers
    FROM local_conn
    GROUP BY number, host
)
SELECT DATE '1970-01-01' + number::INTEGER AS day, * EXCLUDE (number),
    (
        SELECT service FROM local_conn
        WHERE id_orig_h = d.host AND t // 86400000000 = number AND service NOT IN (FROM missing)
        GROUP BY service ORDER BY count(*) DESC, service LIMIT 1
    ) AS top_service,
    (
        SELECT count(*) FROM dns WHERE id_orig_h = d.host AND t // 86400000000 = number
    ) AS dns_lookups,
    (
        SELECT count(*) FROM dns
        WHERE id_orig_h = d.host AND t // 86400000000 = number AND rcode_name = 'NXDOMAIN'
    ) AS failed_lookups,
    (
        SELECT count(*) FROM http
        WHERE id_orig_h = d.host AND t // 86400000000 = number AND id_resp_p = '80'
    ) AS plaintext_requests
FROM days d
