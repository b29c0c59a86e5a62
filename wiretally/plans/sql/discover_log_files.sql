WITH paths AS (
    SELECT DISTINCT path, split(path, '/') AS parts,
        CASE WHEN len(parts) > 1 AND parts[1] SIMILAR TO '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'
            THEN try_cast(parts[1] AS DATE) END AS folder_date
    FROM log_archive
)
SELECT path,
    CASE WHEN folder_date IS NULL THEN 'no_date_folder'
        WHEN len(parts) > 2 THEN 'nested'
        WHEN path LIKE '%.log' OR path LIKE '%.log.gz' THEN 'log_file'
        ELSE 'not_a_log' END AS verdict,
    folder_date,
    CASE WHEN folder_date IS NOT NULL
        THEN dense_rank() OVER (ORDER BY folder_date DESC NULLS LAST, parts[1] DESC)::INTEGER
        END AS folder_rank,
    CASE WHEN verdict = 'log_file'
        THEN translate(split(parts[2], '.')[1], capitals || '-', lower(capitals) || '_')
        END AS log_type,
    CASE WHEN verdict = 'log_file' THEN path LIKE '%.gz' END AS compressed
FROM paths, formats
