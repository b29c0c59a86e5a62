SELECT (t + 30000000) // 60000000 * 60 AS time, count(*) AS value
FROM dns_in_range
GROUP BY ALL
ORDER BY time
