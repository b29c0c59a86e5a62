SELECT host, software_type, name_lower AS name, make_timestamp(t) AS changed_at,
    array_to_string(earlier, '.') AS old_version, array_to_string(parts, '.') AS new_version,
    parts < earlier AS downgrade
FROM (
    SELECT *,
        lag(parts) OVER (PARTITION BY host, software_type, name_lower ORDER BY t, parts) AS earlier
    FROM software
    WHERE software_type NOT IN (FROM missing)
)
WHERE parts <> earlier
