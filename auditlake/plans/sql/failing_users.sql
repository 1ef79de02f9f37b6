SELECT user_email, count(*) AS failure_count, count(DISTINCT source_ip) AS distinct_ips
FROM {{auth_failures}}
WHERE event_time BETWEEN '2026-04-08 18:00' AND '2026-04-09 18:00' AND user_email IS NOT NULL
GROUP BY ALL
HAVING failure_count > 5
