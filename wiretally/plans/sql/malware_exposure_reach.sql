WITH RECURSIVE exposures(host, t, fetched) AS (
    SELECT id_orig_h, t, true FROM harmful_files
    UNION
    SELECT id_resp_h, conn.t, false
    FROM exposures JOIN conn ON id_orig_h = host AND conn.t > exposures.t
    WHERE conn_state = 'SF' AND local_resp = 'T' AND id_resp_p IN ('22', '445')
        AND id_resp_h NOT IN (FROM missing)
)
SELECT host, make_timestamp(min(t)) AS exposed_at, bool_or(fetched) AS fetched_itself
FROM exposures
GROUP BY host
