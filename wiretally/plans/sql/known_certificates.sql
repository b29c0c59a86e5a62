SELECT id_resp_h AS host, certificate_subject AS subject, certificate_serial AS serial,
    make_timestamp(min(t)) AS first_seen, make_timestamp(max(t)) AS last_seen,
    count(DISTINCT uid) AS sessions
FROM ssl JOIN x509_log USING (fingerprint)
WHERE t IS NOT NULL AND id_resp_h NOT IN (FROM missing)
    AND certificate_subject NOT IN (FROM missing) AND certificate_serial NOT IN (FROM missing)
GROUP BY ALL
