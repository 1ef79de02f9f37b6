SELECT vendor, event_time, event_id, event_type, actor_type, user_email AS actor_email,
    user_id AS actor_user_id, actor_api_key_id, subject_api_key_id, organization_id
FROM {{audit_events}}
WHERE event_time BETWEEN '2026-03-10 18:00' AND '2026-04-09 18:00'
    AND if(vendor = 'anthropic',
        event_type IN (
            'api_key_created', 'api_key_updated',
            'admin_api_key_created', 'admin_api_key_updated', 'admin_api_key_deleted',
            'platform_api_key_created', 'platform_api_key_updated',
            'scoped_api_key_deleted', 'scoped_api_key_updated'),
        event_type IN ('api_key.created', 'api_key.updated', 'api_key.deleted'))
ORDER BY event_time DESC
