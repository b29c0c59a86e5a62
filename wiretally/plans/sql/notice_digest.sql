SELECT date_trunc('day', make_timestamp(t))::TIMESTAMP AS period_start, rule, id_orig_h AS host,
    make_timestamp(min(t)) AS first_seen, first(msg ORDER BY t, msg) AS first_msg,
    make_timestamp(max(t)) AS last_seen, count(*) AS notices
FROM notices
GROUP BY 1, 2, 3
