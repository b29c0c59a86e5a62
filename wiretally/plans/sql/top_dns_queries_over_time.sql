SELECT (t + 30000000) // 60000000 * 60 AS time, query AS metric, count(*) AS value
FROM dns_in_range
WHERE query IN (
    SELECT query FROM dns_in_range GROUP BY query ORDER BY count(*) DESC, query NULLS FIRST LIMIT 20
)
GROUP BY ALL
ORDER BY time
