-- Views shared by the statements. `t` is a row's time in microseconds, null if it is not valid.
WITH
missing(marker) AS (VALUES (''), ('-'), ('(empty)')),
formats AS (
    SELECT '[0-9]{1,10}(\.[0-9]{1,6})?' AS seconds,
        '[0-9]{1,15}' AS digits,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
        replace(
            '[fF][dD]00:.*|(10\.#|172\.(1[6-9]|2[0-9]|3[01])|192\.168)\.#\.#',
            '#', '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])'
        ) AS local_address
),
conn AS (
    SELECT conn_log.*,
        CASE WHEN ts SIMILAR TO seconds THEN (ts::DECIMAL(24, 6) * 1000000)::BIGINT END AS t,
        CASE WHEN duration SIMILAR TO seconds
            THEN (duration::DECIMAL(24, 6) * 1000000)::BIGINT END AS lasted,
        CASE WHEN orig_bytes SIMILAR TO digits THEN orig_bytes::BIGINT END AS sent,
        CASE WHEN resp_bytes SIMILAR TO digits THEN resp_bytes::BIGINT END AS received,
        CASE WHEN orig_bytes IS NOT NULL THEN coalesce(sent, 0) END AS sent_lenient,
        CASE WHEN resp_bytes IS NOT NULL THEN coalesce(received, 0) END AS received_lenient,
        CASE WHEN id_resp_p SIMILAR TO digits
            THEN try_cast(id_resp_p AS USMALLINT)::INTEGER END AS port
    FROM conn_log, formats
),
dns AS (
    SELECT dns_log.*,
        CASE WHEN ts SIMILAR TO seconds THEN (ts::DECIMAL(24, 6) * 1000000)::BIGINT END AS t,
        translate(query, capitals, lower(capitals)) AS query_lower
    FROM dns_log, formats
),
http AS (
    SELECT http_log.*,
        CASE WHEN ts SIMILAR TO seconds THEN (ts::DECIMAL(24, 6) * 1000000)::BIGINT END AS t,
        translate(host, capitals, lower(capitals)) AS host_lower,
        translate(uri, capitals, lower(capitals)) AS uri_lower
    FROM http_log, formats
),
ssl AS (
    SELECT ssl_log.*,
        CASE WHEN ts SIMILAR TO seconds THEN (ts::DECIMAL(24, 6) * 1000000)::BIGINT END AS t,
        translate(server_name, capitals, lower(capitals)) AS server_name_lower,
        [f FOR f IN split(cert_chain_fps, ',') IF f NOT IN ('', '-', '(empty)')][1] AS fingerprint
    FROM ssl_log, formats
),
ssh AS (
    SELECT ssh_log.*,
        CASE WHEN ts SIMILAR TO seconds THEN (ts::DECIMAL(24, 6) * 1000000)::BIGINT END AS t
    FROM ssh_log, formats
),
conn_in_range AS (FROM conn WHERE t >= 1740808800000000 AND t < 1741975200000000),
dns_in_range AS (FROM dns WHERE t >= 1740808800000000 AND t < 1741975200000000),
local_conn AS (
    FROM conn WHERE t IS NOT NULL AND local_orig = 'T' AND id_orig_h NOT IN (FROM missing)
),
device_conn AS (
    SELECT *, id_orig_h || '-' || id_orig_p || '/' || proto AS device_key
    FROM conn
    WHERE t IS NOT NULL AND id_orig_h NOT IN (FROM missing) AND id_orig_p NOT IN (FROM missing)
        AND proto NOT IN (FROM missing)
),
notices AS (
    SELECT 'new_device' AS rule, 'New device seen: ' || device_key AS msg, *
    FROM device_conn
    QUALIFY row_number() OVER (
        PARTITION BY id_orig_h, id_orig_p, proto ORDER BY t, uid, id_resp_h, id_resp_p
    ) = 1
    UNION ALL BY NAME
    SELECT 'plaintext_http' AS rule,
        'Plaintext HTTP request: ' || coalesce(method, '-') || ' ' || coalesce(uri, '-') AS msg, *
    FROM http
    WHERE id_resp_p = '80' AND t IS NOT NULL
),
dns_answers AS (
    FROM (SELECT *, unnest(split(answers, ',')) AS answer FROM dns)
    WHERE query NOT IN (FROM missing) AND answer NOT IN (FROM missing)
),
ssh_failures AS (
    SELECT DISTINCT id_orig_h, uid, t
    FROM ssh
    WHERE t IS NOT NULL AND auth_success = 'F' AND id_orig_h NOT IN (FROM missing)
),
software AS (
    SELECT host, software_type,
        CASE WHEN ts SIMILAR TO seconds THEN (ts::DECIMAL(24, 6) * 1000000)::BIGINT END AS t,
        translate(name, capitals, lower(capitals)) AS name_lower,
        [
            CASE WHEN part SIMILAR TO digits THEN part::BIGINT ELSE 0 END
            FOR part IN [version_major, version_minor, version_minor2]
        ] AS parts
    FROM software_log, formats
    WHERE ts SIMILAR TO seconds AND version_major SIMILAR TO digits
        AND host NOT IN (FROM missing) AND name NOT IN (FROM missing)
),
harmful_files AS (
    SELECT f.* EXCLUDE (sha1), m.detection_rate,
        CASE WHEN ts SIMILAR TO seconds THEN (ts::DECIMAL(24, 6) * 1000000)::BIGINT END AS t,
        translate(f.sha1, capitals, lower(capitals)) AS sha1
    FROM files_log f, formats, malware_hashes m
    WHERE lower(f.sha1) = lower(m.sha1) AND m.detection_rate >= 10 AND ts SIMILAR TO seconds
        AND f.sha1 NOT IN (FROM missing) AND id_orig_h NOT IN (FROM missing)
),
addresses(address) AS (
    SELECT id_resp_h FROM conn_log UNION SELECT unnest([id_orig_h, id_resp_h]) FROM ssh_log
),
places AS (
    SELECT address, country_code, city
    FROM (
        SELECT address, [try_cast(part AS UTINYINT)::BIGINT FOR part IN split(address, '.')] AS o
        FROM addresses
        WHERE address SIMILAR TO '(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*)){3}'
    )
    JOIN geo_ranges ON ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] BETWEEN first_ip AND last_ip
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY last_ip - first_ip, range_id) = 1
)
