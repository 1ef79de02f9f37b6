SELECT user_email, source_ip, count(*) AS event_count, range_id, country, city, latitude, longitude
FROM {{audit_events}}
LEFT JOIN {{located_addresses}} USING (source_ip)
WHERE user_email IS NOT NULL AND source_ip IS NOT NULL
GROUP BY ALL
