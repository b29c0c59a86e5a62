WITH times AS (
    SELECT 'conn' AS log_type, t FROM conn
    UNION SELECT 'dns', t FROM dns
    UNION SELECT 'http', t FROM http
)
SELECT log_type, make_timestamp(earlier) AS gap_start, make_timestamp(t) AS gap_end,
    (t - earlier) // 1000000 AS gap_seconds
FROM (SELECT *, lag(t) OVER (PARTITION BY log_type ORDER BY t) AS earlier FROM times)
WHERE t - earlier > 1800000000
