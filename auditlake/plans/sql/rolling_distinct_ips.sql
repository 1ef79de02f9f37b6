SELECT user_email, min(event_time) AS first_alert, max(event_time) AS last_alert,
    max(addresses) AS peak_ips
FROM (
    SELECT user_email, event_time, count(DISTINCT source_ip) OVER (
        PARTITION BY user_email ORDER BY event_time RANGE INTERVAL 24 HOUR PRECEDING) AS addresses
    FROM {{audit_events}}
    WHERE user_email IS NOT NULL AND source_ip IS NOT NULL)
WHERE addresses > 3
GROUP BY ALL
