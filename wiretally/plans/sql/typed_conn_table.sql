SELECT t IS NULL AS quarantined, make_timestamp(t) AS ts, make_timestamp(t)::DATE AS day, uid,
    id_orig_h,
    CASE WHEN id_orig_p SIMILAR TO digits
        THEN try_cast(id_orig_p AS USMALLINT)::INTEGER END AS id_orig_p,
    id_resp_h, port AS id_resp_p, proto,
    [s FOR s IN split(coalesce(service, ''), ',') IF s NOT IN ('', '-', '(empty)')] AS services,
    lasted / 1e6 AS duration, sent AS orig_bytes, received AS resp_bytes,
    CASE local_orig WHEN 'T' THEN true WHEN 'F' THEN false END AS local_orig
FROM conn, formats
