WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([id_orig_h, id_resp_h]) AS host, unnest([id_resp_h, id_orig_h]) AS other
    FROM conn_log
    WHERE conn_state = 'SF' AND local_orig = 'T' AND local_resp = 'T' AND id_orig_h <> id_resp_h
        AND id_orig_h NOT IN (FROM missing) AND id_resp_h NOT IN (FROM missing)
),
reaches(host, other) AS (
    FROM links
    UNION
    SELECT reaches.host, links.other FROM reaches JOIN links ON links.host = reaches.other
)
SELECT host, min(other) AS group_id, count(*) AS group_size
FROM reaches
GROUP BY host
