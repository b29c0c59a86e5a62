WITH days AS (
    SELECT id_orig_h AS host, make_timestamp(t)::DATE AS day,
        coalesce(sum(sent), 0)::BIGINT AS sent_bytes
    FROM local_conn
    GROUP BY ALL
)
SELECT d.host, d.day, d.sent_bytes,
    median(e.sent_bytes) AS baseline_bytes, count(*)::INTEGER AS baseline_days
FROM days d JOIN days e ON e.host = d.host AND d.day - e.day BETWEEN 1 AND 7
GROUP BY ALL
HAVING baseline_days >= 3 AND d.sent_bytes > 5 * baseline_bytes
