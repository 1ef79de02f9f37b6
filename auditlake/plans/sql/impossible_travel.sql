WITH moves AS (
    SELECT *, lag({time: event_time, ip: source_ip, country: country, lat: latitude, lon: longitude})
        OVER (PARTITION BY user_email ORDER BY event_time, vendor, event_id) AS previous
    FROM {{audit_events}}
    JOIN {{located_addresses}} USING (source_ip)
    WHERE user_email IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT vendor, event_id, user_email, event_time, source_ip, country,
    previous.time AS previous_time, previous.ip AS previous_ip, previous.country AS previous_country,
    2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - previous.lat) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(previous.lat))
            * sin(radians(longitude - previous.lon) / 2) ** 2))) AS distance_km
FROM moves
WHERE distance_km > 100
    AND distance_km > (epoch_us(event_time) - epoch_us(previous_time)) / 3600e6 * 900
