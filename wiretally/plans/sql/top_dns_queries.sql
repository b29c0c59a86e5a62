SELECT query, count(*) AS count
FROM dns_in_range
GROUP BY ALL
ORDER BY count DESC, query NULLS FIRST
LIMIT 30
