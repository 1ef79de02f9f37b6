SELECT event_id, event_time, ingest_time,
    coalesce(event_time < watermark - INTERVAL 300 SECOND, false) AS recovered
FROM {{landed_audit_copies}}
JOIN {{feed_settings}} USING (vendor)
ANTI JOIN forwarded_ids USING (vendor, event_id)
WHERE vendor = 'anthropic' AND event_time BETWEEN '2026-04-09 23:55' AND '2026-04-11 00:00'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
