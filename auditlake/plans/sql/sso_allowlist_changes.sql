SELECT vendor, event_id, event_time, event_type, user_email, source_ip, organization_id
FROM {{audit_events}}
WHERE contains(event_type, 'sso_') OR contains(event_type, 'ip_allowlist')
ORDER BY event_time DESC
