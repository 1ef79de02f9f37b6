SELECT event_id, event_time,
    event_id IN (SELECT event_id FROM forwarded_ids WHERE vendor = 'openai') AS sent_before
FROM {{landed_audit_copies}}
JOIN {{feed_settings}} USING (vendor)
WHERE vendor = 'openai'
    AND event_time BETWEEN TIMESTAMP '2026-04-10 06:30' - lookback AND '2026-04-10 06:30'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
