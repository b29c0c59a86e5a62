WITH versions AS (
    SELECT size_bytes,
        translate(split(split(path, '/')[2], '.')[1], capitals || '-', lower(capitals) || '_')
            AS log_type,
        make_timestamp(epoch_us(modified_at))::DATE - try_cast(split(path, '/')[1] AS DATE) AS late,
        modified_at = min(modified_at) OVER (PARTITION BY path) AS is_first
    FROM log_archive, formats
    WHERE path SIMILAR TO '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}/[^/]*\.log(\.gz)?'
)
SELECT log_type, late::INTEGER AS days_late, count(*) FILTER (is_first) AS new_files,
    count(*) FILTER (NOT is_first) AS later_versions, sum(size_bytes)::BIGINT AS size_bytes
FROM versions
WHERE late IS NOT NULL
GROUP BY 1, 2
