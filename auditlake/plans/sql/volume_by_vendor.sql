SELECT vendor, date_trunc('hour', event_time) AS hour, count(*) AS event_count
FROM {{message_events}}
WHERE event_time BETWEEN '2026-04-02 18:00' AND '2026-04-09 18:00'
GROUP BY ALL
ORDER BY hour DESC, vendor
