SELECT id_resp_h AS host, fingerprint, problem,
    count(DISTINCT uid) AS sessions, make_timestamp(min(t)) AS first_seen
FROM (
    SELECT id_resp_h, fingerprint, uid, t, unnest([
        CASE WHEN certificate_not_valid_after SIMILAR TO seconds
            AND try_cast(certificate_not_valid_after AS DECIMAL(24, 6)) * 1000000 < t
            THEN 'expired' END,
        CASE WHEN certificate_not_valid_before SIMILAR TO seconds
            AND try_cast(certificate_not_valid_before AS DECIMAL(24, 6)) * 1000000 > t
            THEN 'not_yet_valid' END,
        CASE WHEN certificate_subject NOT IN ('', '-', '(empty)')
            AND certificate_subject = certificate_issuer
            THEN 'self_signed' END
    ]) AS problem
    FROM ssl JOIN x509_log USING (fingerprint), formats
)
WHERE problem IS NOT NULL AND t IS NOT NULL AND id_resp_h NOT IN (FROM missing)
GROUP BY ALL
