SELECT query, count(*) AS total_count, min(t) / 1e6 AS first_seen, max(t) / 1e6 AS last_seen
FROM dns_in_range
GROUP BY ALL
ORDER BY total_count DESC
