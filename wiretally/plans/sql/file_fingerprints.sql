WITH versions AS (
    SELECT path, make_timestamp(epoch_us(modified_at)) AS modified_at,
        coalesce(md5(content), md5(concat_ws(':', path, epoch_us(modified_at) / 1e6, size_bytes)))
            AS fingerprint,
        content IS NULL AS fallback
    FROM log_archive
)
SELECT *,
    CASE lag(fingerprint) OVER (PARTITION BY path ORDER BY modified_at) = fingerprint
        WHEN true THEN 'same' WHEN false THEN 'changed' ELSE 'new' END AS change
FROM versions
