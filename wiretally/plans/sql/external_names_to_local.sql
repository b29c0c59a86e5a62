SELECT regexp_replace(query_lower, '\.$', '') AS name, answer AS address,
    make_timestamp(min(t)) AS first_seen, make_timestamp(max(t)) AS last_seen,
    count(DISTINCT id_orig_h) FILTER (id_orig_h NOT IN (FROM missing)) AS clients
FROM dns_answers, formats
WHERE t IS NOT NULL AND '.' || name NOT LIKE '%.lan.test' AND answer SIMILAR TO local_address
GROUP BY name, address
