SELECT make_timestamp(t) AS ts, uid, id_orig_h, id_resp_h, 'Notice::Info' AS note,
    'Plaintext HTTP request: ' || coalesce(method, '-') || ' ' || coalesce(uri, '-') AS msg
FROM http
WHERE id_resp_p = '80'
