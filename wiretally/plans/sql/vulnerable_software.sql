WITH rules AS (
    SELECT rule_id, advisory, translate(name, capitals, lower(capitals)) AS name_lower,
        [
            coalesce(part::BIGINT, 0)
            FOR part IN [min_version.major, min_version.minor, min_version.minor2]
        ] AS lowest,
        [
            coalesce(part::BIGINT, 1000000000000000)
            FOR part IN [max_version.major, max_version.minor, max_version.minor2]
        ] AS highest
    FROM vulnerable_versions, formats
)
SELECT host, rule_id, array_to_string(parts, '.') AS version, advisory,
    make_timestamp(min(t)) AS first_seen, make_timestamp(max(t)) AS last_seen
FROM software JOIN rules USING (name_lower)
WHERE lowest <= parts AND parts <= highest
GROUP BY ALL
