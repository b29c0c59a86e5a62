WITH spans AS (
    SELECT DISTINCT id_orig_h, uid, t, t + lasted AS ended
    FROM conn
    WHERE t IS NOT NULL AND lasted > 0 AND id_orig_h NOT IN (FROM missing)
),
starts AS (
    SELECT s.id_orig_h, s.t, count(*) AS open
    FROM spans s JOIN spans o ON o.id_orig_h = s.id_orig_h AND o.t <= s.t AND s.t < o.ended
    GROUP BY s.id_orig_h, s.uid, s.t, s.ended
)
SELECT id_orig_h, max(open) AS peak_open,
    make_timestamp(first(t ORDER BY open DESC, t)) AS peak_at, count(*) AS connections
FROM starts
GROUP BY id_orig_h
