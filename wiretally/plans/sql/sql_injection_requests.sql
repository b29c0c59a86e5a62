WITH judged AS (
    SELECT *,
        uri_lower.replace('+', ' ').replace('%20', ' ').replace('%27', '''').replace('%3d', '=')
            AS decoded,
        CASE WHEN regexp_matches(decoded, 'union +(all +)?select') THEN 'union'
            WHEN regexp_matches(decoded, ''' *(or|and) +[^ &=]+ *=') THEN 'tautology'
            WHEN regexp_matches(decoded, '; *drop +table') THEN 'stacked'
            WHEN regexp_matches(decoded, 'sleep\([0-9]+\)') THEN 'delay' END AS kind
    FROM http
)
SELECT make_timestamp(t) AS ts, uid, id_orig_h, id_resp_h, uri, kind,
    count(*) OVER (PARTITION BY id_orig_h) AS attacker_requests,
    count(*) OVER (PARTITION BY id_resp_h) AS victim_requests
FROM judged
WHERE kind IS NOT NULL
