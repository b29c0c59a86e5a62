SELECT id_orig_h, sum(sent_lenient)::BIGINT AS total_orig_bytes
FROM conn_in_range
GROUP BY ALL
ORDER BY total_orig_bytes DESC NULLS LAST, id_orig_h
LIMIT 20
