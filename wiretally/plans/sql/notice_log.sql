SELECT rule, 'Notice::Info' AS note, msg,
    struct_pack(ts := make_timestamp(t), uid, id_orig_h, id_orig_p, id_resp_h, id_resp_p) AS conn
FROM notices
