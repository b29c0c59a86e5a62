SELECT min(t) / 1e6 AS ts, id_orig_h, id_resp_h,
    first(c.id_resp_p ORDER BY t, c.id_resp_p) AS id_resp_p,
    sum(sent_lenient)::BIGINT AS total_orig, sum(received_lenient)::BIGINT AS total_resp
FROM conn_in_range c
GROUP BY id_orig_h, id_resp_h
ORDER BY min(t), total_resp DESC NULLS LAST
