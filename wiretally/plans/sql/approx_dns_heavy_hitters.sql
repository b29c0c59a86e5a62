SELECT query, count(*) AS approx_count, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM dns_log
WHERE query NOT IN (FROM missing)
GROUP BY query
QUALIFY approx_count * 200 >= total_rows
