SELECT DATE '2026-04-09' AS day, count(*) AS request_count
FROM {{api_reads}}
WHERE event_time BETWEEN '2026-04-09 00:00' AND '2026-04-09 18:00'
