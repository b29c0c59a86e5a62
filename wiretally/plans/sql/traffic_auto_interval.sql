SELECT range_seconds, interval_seconds,
    (t // 1000000 + interval_seconds // 2) // interval_seconds * interval_seconds AS time,
    id_orig_h AS metric, sum(sent_lenient)::BIGINT AS value
FROM conn
JOIN (VALUES (3000::BIGINT, 60), (86400, 300), (1166400, 900)) r(range_seconds, interval_seconds)
    ON t // 1000000 >= 1741975200 - range_seconds AND t // 1000000 < 1741975200
GROUP BY ALL
