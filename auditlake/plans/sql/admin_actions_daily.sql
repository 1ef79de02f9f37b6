SELECT event_time::DATE AS day, event_type, count(*) AS event_count
FROM {{message_events}}
WHERE vendor = 'openai' AND event_time BETWEEN '2026-04-02 18:00' AND '2026-04-09 18:00'
    AND regexp_matches(event_type, '(api_key|service_account|user|role|invite)\.')
GROUP BY ALL
