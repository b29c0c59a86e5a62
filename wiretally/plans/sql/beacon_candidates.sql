WITH times AS (
    SELECT DISTINCT id_orig_h, id_resp_h, id_resp_p, t
    FROM local_conn
    WHERE local_resp = 'F' AND id_resp_h NOT IN (FROM missing) AND id_resp_p NOT IN (FROM missing)
),
gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY id_orig_h, id_resp_h, id_resp_p ORDER BY t) AS gap
    FROM times
),
channels AS (
    SELECT id_orig_h, id_resp_h, id_resp_p, list(gap ORDER BY gap) AS sizes,
        sizes[(count(*) + 1) // 2] AS median
    FROM gaps
    WHERE gap IS NOT NULL
    GROUP BY id_orig_h, id_resp_h, id_resp_p
)
SELECT id_orig_h, id_resp_h, id_resp_p, len(sizes) + 1 AS contacts,
    median / 1e6 AS median_gap_seconds,
    len([g FOR g IN sizes IF abs(g - median) * 10 <= median]) / len(sizes) AS regular_share
FROM channels
WHERE contacts >= 10 AND median >= 10000000 AND regular_share >= 0.8
