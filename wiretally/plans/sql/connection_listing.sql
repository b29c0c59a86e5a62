SELECT rank() OVER (ORDER BY t, received DESC NULLS LAST) AS position, t / 1e6 AS ts,
    uid, id_orig_h, id_resp_h, id_resp_p, sent AS orig_bytes, received AS resp_bytes
FROM conn_in_range
ORDER BY 1
