WITH cells(log_type, column_name, cell) AS (
    SELECT 'conn', * FROM conn_log UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dns', * FROM dns_log UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'http', * FROM http_log UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ssl', * FROM ssl_log UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'x509', * FROM x509_log UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ssh', * FROM ssh_log UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'files', * FROM files_log UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'software', * FROM software_log UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
),
judged AS (
    SELECT log_type, column_name, cell,
        CASE WHEN column_name SIMILAR TO 'ts|certificate_not_valid_.*' THEN 'time'
            WHEN column_name IN ('duration', 'rtt') THEN 'duration'
            WHEN column_name SIMILAR TO '.*_(bytes|pkts|len|length|code|attempts)|version_m.*'
                THEN 'count'
            WHEN column_name SIMILAR TO '.*_p' THEN 'port'
            WHEN column_name SIMILAR TO 'local_.*|resumed|established|auth_success' THEN 'flag'
            END AS kind,
        cell IS NULL OR cell IN (FROM missing) AS is_missing,
        CASE kind WHEN 'count' THEN cell SIMILAR TO digits
            WHEN 'port' THEN cell SIMILAR TO digits AND try_cast(cell AS USMALLINT) IS NOT NULL
            WHEN 'flag' THEN cell IN ('T', 'F')
            ELSE cell SIMILAR TO seconds END AS is_valid
    FROM cells, formats
)
SELECT log_type, column_name, kind, count(*) FILTER (is_valid) AS valid_rows,
    count(*) FILTER (is_missing) AS missing_rows,
    count(*) FILTER (NOT is_missing AND NOT is_valid) AS junk_rows,
    min(cell) FILTER (NOT is_missing AND NOT is_valid) AS junk_example
FROM judged
WHERE kind IS NOT NULL
GROUP BY 1, 2, 3
