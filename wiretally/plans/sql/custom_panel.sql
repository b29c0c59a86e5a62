SELECT t // 3600000000 * 3600 AS time, id_resp_p AS metric, sum(received)::BIGINT AS value
FROM conn_in_range
WHERE received IS NOT NULL
GROUP BY ALL
