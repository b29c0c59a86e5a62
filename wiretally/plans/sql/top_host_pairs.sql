SELECT id_orig_h, id_resp_h,
    sum(sent_lenient)::BIGINT AS total_orig, sum(received_lenient)::BIGINT AS total_resp
FROM conn_in_range
GROUP BY ALL
ORDER BY total_resp DESC NULLS LAST, id_orig_h, id_resp_h
LIMIT 30
