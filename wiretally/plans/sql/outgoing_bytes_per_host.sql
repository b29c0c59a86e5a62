SELECT (t + 30000000) // 60000000 * 60 AS time, id_orig_h AS metric,
    sum(sent_lenient)::BIGINT AS value
FROM conn_in_range
GROUP BY ALL
ORDER BY time
