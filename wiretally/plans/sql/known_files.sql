WITH transfers AS (
    SELECT translate(sha1, capitals, lower(capitals)) AS sha1, id_orig_h,
        CASE WHEN ts SIMILAR TO seconds THEN (ts::DECIMAL(24, 6) * 1000000)::BIGINT END AS t,
        CASE WHEN seen_bytes SIMILAR TO digits THEN seen_bytes::BIGINT END AS size
    FROM files_log f, formats
    WHERE f.sha1 NOT IN (FROM missing) AND id_orig_h NOT IN (FROM missing)
)
SELECT sha1, make_timestamp(min(t)) AS first_seen,
    first(id_orig_h ORDER BY t, id_orig_h) AS first_host, make_timestamp(max(t)) AS last_seen,
    count(DISTINCT id_orig_h) AS hosts, max(size) AS size_bytes
FROM transfers
WHERE t IS NOT NULL
GROUP BY sha1
