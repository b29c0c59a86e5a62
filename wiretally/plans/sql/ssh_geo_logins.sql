SELECT address AS remote_address, direction, country_code, city,
    count(DISTINCT uid) AS connections,
    count(DISTINCT uid) FILTER (auth_success = 'T') AS logins,
    count(DISTINCT uid) FILTER (auth_success = 'F') AS failures
FROM (
    SELECT *, CASE direction WHEN 'INBOUND' THEN id_orig_h WHEN 'OUTBOUND' THEN id_resp_h END
        AS address
    FROM ssh
)
LEFT JOIN places USING (address)
WHERE address NOT IN (FROM missing)
GROUP BY ALL
