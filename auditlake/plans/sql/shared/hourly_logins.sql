SELECT hour, count(*) FILTER (event_type = 'login.succeeded') AS login_count,
    count(event_id) - login_count AS other_events
FROM range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-09 18:00', INTERVAL 1 HOUR) AS hours(hour)
LEFT JOIN {{message_events}} ON vendor = 'openai' AND date_trunc('hour', event_time) = hour
GROUP BY hour
