SELECT name, count(*) AS connections, count(DISTINCT id_orig_h) AS hosts,
    coalesce(sum(sent), 0)::BIGINT AS sent_bytes,
    coalesce(sum(received), 0)::BIGINT AS received_bytes
FROM (
    SELECT *, (
        SELECT query_lower
        FROM dns_answers d
        WHERE d.id_orig_h = c.id_orig_h AND d.answer = c.id_resp_h
            AND c.t - d.t BETWEEN 0 AND 3600000000
        ORDER BY d.t DESC, query_lower
        LIMIT 1
    ) AS name
    FROM conn c
    WHERE t IS NOT NULL AND id_orig_h NOT IN (FROM missing)
)
GROUP BY name
