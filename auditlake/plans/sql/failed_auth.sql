SELECT vendor, user_email, source_ip, event_type, count(*) AS failure_count,
    count(DISTINCT source_ip) AS distinct_ips,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {{auth_failures}}
WHERE event_time BETWEEN '2026-04-08 18:00' AND '2026-04-09 18:00'
GROUP BY ALL
ORDER BY failure_count DESC, vendor, user_email NULLS LAST, source_ip NULLS LAST, event_type
LIMIT 200
