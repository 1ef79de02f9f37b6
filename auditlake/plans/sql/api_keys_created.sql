SELECT vendor, event_id, event_time, event_type, actor_type, user_email, actor_api_key_id,
    subject_api_key_id AS api_key_id
FROM {{audit_events}}
WHERE event_time BETWEEN '2026-04-08 18:00' AND '2026-04-09 18:00'
    AND event_type IN ('admin_api_key_created', 'platform_api_key_created', 'api_key.created')
ORDER BY event_time DESC
