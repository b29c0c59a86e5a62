WITH periods AS (
    SELECT time, time * 1000000 AS opens, (time + 900) * 1000000 AS closes
    FROM range(1740808800, 1741975200, 900) p(time)
),
shares AS (
    SELECT time, coalesce(sent, 0) AS sent, coalesce(received, 0) AS received,
        if(lasted > 0, (least(t + lasted, closes) - greatest(t, opens)) / lasted, 1) AS share
    FROM conn JOIN periods ON t < closes AND t + coalesce(lasted, 0) >= opens
)
SELECT time, sum(sent * share) AS sent_bytes, sum(received * share) AS received_bytes
FROM shares
GROUP BY time
HAVING sent_bytes + received_bytes > 0
