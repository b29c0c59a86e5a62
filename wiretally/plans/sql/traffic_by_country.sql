SELECT make_timestamp(t)::DATE AS day, country_code, count(*) AS connections,
    count(DISTINCT id_resp_h) FILTER (id_resp_h NOT IN (FROM missing)) AS servers,
    coalesce(sum(sent), 0)::BIGINT AS sent_bytes,
    coalesce(sum(received), 0)::BIGINT AS received_bytes
FROM conn LEFT JOIN places ON address = id_resp_h
WHERE t IS NOT NULL AND local_orig = 'T' AND local_resp = 'F'
GROUP BY day, country_code
