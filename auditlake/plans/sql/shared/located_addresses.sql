-- Each IPv4 source address that lies in a range, with the lowest such range.
WITH addresses AS (
    SELECT DISTINCT source_ip, TRY_CAST(string_split(source_ip, '.') AS BIGINT[]) AS octets
    FROM {{audit_events}}
    WHERE regexp_full_match(source_ip, '\d{1,3}(\.\d{1,3}){3}')
)
SELECT source_ip, range_id, country, city, latitude, longitude
FROM addresses
JOIN ip_ranges
    ON ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] BETWEEN first_ip AND last_ip
WHERE list_max(octets) <= 255
QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY range_id) = 1
