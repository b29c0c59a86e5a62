SELECT rule, msg, make_timestamp(t) AS ts, uid, id_orig_h, id_resp_h, (
    SELECT regexp_replace(query_lower, '\.$', '') AS name
    FROM dns_answers d
    WHERE d.answer = n.id_resp_h AND n.t - d.t BETWEEN 0 AND 86400000000
    ORDER BY d.t DESC, name
    LIMIT 1
) AS resp_hostname
FROM notices n
