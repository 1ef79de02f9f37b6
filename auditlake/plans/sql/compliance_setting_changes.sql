SELECT event_id, event_time, event_type, organization_id, user_email, user_id, source_ip
FROM {{message_events}}
WHERE vendor = 'anthropic' AND event_type IN (
    'org_compliance_api_settings_updated', 'audit_log_export_started', 'audit_log_export_accessed')
ORDER BY event_time DESC
