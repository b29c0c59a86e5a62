SELECT uid, ts, id_orig_h, id_resp_h, id_resp_p, service, orig_bytes, resp_bytes, conn_state,
    count(*) OVER (PARTITION BY uid) AS copies
FROM (SELECT *, list_value(*COLUMNS(*)) AS cells FROM conn_log)
WHERE uid NOT IN (FROM missing)
QUALIFY row_number() OVER (
    PARTITION BY uid
    ORDER BY len([c FOR c IN cells IF c <> '']) DESC, [coalesce('+' || c, '') FOR c IN cells]
) = 1
