WITH spans AS (
    SELECT id_orig_h AS host, t, t + coalesce(lasted, 0) AS ended, sent,
        max(ended) OVER (
            PARTITION BY id_orig_h ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier_end
    FROM local_conn
),
assigned AS (
    SELECT *, max(t) FILTER (earlier_end IS NULL OR t - earlier_end > 1800000000)
        OVER (PARTITION BY host ORDER BY t) AS started
    FROM spans
)
SELECT host, make_timestamp(started) AS session_start, make_timestamp(max(ended)) AS session_end,
    count(*) AS connections, coalesce(sum(sent), 0)::BIGINT AS sent_bytes
FROM assigned
GROUP BY ALL
