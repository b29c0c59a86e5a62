WITH shown AS (
    SELECT t, id_orig_h AS host FROM conn WHERE conn_state = 'SF' AND local_orig = 'T'
    UNION ALL SELECT t, id_resp_h FROM conn WHERE conn_state = 'SF' AND local_resp = 'T'
)
SELECT make_timestamp(t)::DATE AS day, host,
    make_timestamp(min(t)) AS first_seen, make_timestamp(max(t)) AS last_seen,
    row_number() OVER (PARTITION BY host ORDER BY min(t)) = 1 AS is_new
FROM shown
WHERE t IS NOT NULL AND host NOT IN (FROM missing)
GROUP BY day, host
