SELECT date_trunc('hour', event_time) AS hour, event_type, count(*) AS failure_count
FROM {{auth_failures}}
WHERE event_time BETWEEN '2026-04-08 18:00' AND '2026-04-09 18:00'
GROUP BY ALL
