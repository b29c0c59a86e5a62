WITH banners AS (
    SELECT t, id_orig_h AS address, 'SSH::CLIENT' AS software_type, client AS banner FROM ssh
    UNION SELECT t, id_resp_h, 'SSH::SERVER', server FROM ssh
    UNION SELECT t, id_orig_h, 'HTTP::BROWSER', user_agent FROM http
),
stripped AS (
    SELECT t, address, software_type, regexp_replace(
        banner, '^SSH-[0-9.]+-|\((?:[^()]|\([^()]*\)?)*\)?|\[[^\]]*\]?', ';', 'g'
    ) AS text, '(?:^|[ ;,])([A-Za-z][^/;,]{0,99}?)[/_ -]v?([0-9][^ /;,]*)' AS product
    FROM banners, formats
    WHERE t IS NOT NULL AND address SIMILAR TO local_address
),
products AS (
    SELECT t, address AS host, software_type,
        unnest(regexp_extract_all(text, product, 1)) AS name,
        unnest(regexp_extract_all(text, product, 2)) AS version
    FROM stripped
)
SELECT host, software_type, name, version,
    make_timestamp(min(t)) AS first_seen, make_timestamp(max(t)) AS last_seen
FROM products
GROUP BY ALL
