SELECT id_orig_h AS host, sha1, max(detection_rate) AS detection_rate,
    count(DISTINCT fuid) AS transfers, make_timestamp(min(t)) AS first_seen,
    list_sort([s FOR s IN list(DISTINCT id_resp_h) IF s NOT IN ('', '-', '(empty)')]) AS sources
FROM harmful_files
GROUP BY id_orig_h, sha1
