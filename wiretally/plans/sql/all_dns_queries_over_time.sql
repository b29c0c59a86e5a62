SELECT (t + 30000000) // 60000000 * 60 AS time, query AS metric, count(*) AS value
FROM dns_in_range
WHERE query IS NOT NULL
GROUP BY ALL
ORDER BY time
