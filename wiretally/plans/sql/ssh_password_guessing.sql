WITH bursts AS (
    SELECT id_orig_h, t,
        count(*) OVER (PARTITION BY id_orig_h ORDER BY t RANGE 1799999999 PRECEDING) AS size
    FROM ssh_failures
),
guessers AS (
    SELECT id_orig_h, min(t) FILTER (size >= 30) AS detected, max(size) AS peak, count(*) AS total
    FROM bursts
    GROUP BY ALL
)
SELECT id_orig_h, make_timestamp(detected) AS detected_at,
    peak AS peak_failures, total AS total_failures,
    EXISTS (
        FROM ssh WHERE ssh.id_orig_h = g.id_orig_h AND auth_success = 'T' AND t >= detected
    ) AS later_success
FROM guessers g
WHERE peak >= 30
