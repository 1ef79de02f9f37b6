SELECT login_email AS user_email, count(DISTINCT source_ip) AS distinct_ips,
    count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
    list_sort(list(DISTINCT source_ip)) AS source_ips
FROM {{audit_events}}
WHERE event_time BETWEEN '2026-04-02 18:00' AND '2026-04-09 18:00'
    AND login_email IS NOT NULL AND source_ip IS NOT NULL
GROUP BY login_email
HAVING distinct_ips > 1
ORDER BY distinct_ips DESC, event_count DESC, login_email
LIMIT 100
