SELECT ends.uid, side, address,
    min(query_lower) AS hostname, count(DISTINCT query_lower) AS name_count
FROM (
    SELECT uid, unnest(['client', 'server']) AS side, unnest([id_orig_h, id_resp_h]) AS address
    FROM ssh
    WHERE auth_success = 'T' AND uid NOT IN (FROM missing)
) ends
JOIN dns_answers ON answer = address
WHERE query_lower LIKE '%.%'
    AND split(query_lower, '.')[1] SIMILAR TO '(ns|dns|smtp|mail|pop|imap|www|ftp)[0-9]*'
GROUP BY ALL
