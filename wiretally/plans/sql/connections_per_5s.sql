SELECT (t + 2500000) // 5000000 * 5 AS time, count(*) AS value
FROM conn_in_range
GROUP BY ALL
ORDER BY time
