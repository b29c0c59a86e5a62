SELECT device_key, 'Notice::Info' AS note, 'New device seen: ' || device_key AS msg,
    make_timestamp(t) AS ts, uid
FROM device_conn
QUALIFY row_number() OVER (PARTITION BY device_key ORDER BY t, uid) = 1
