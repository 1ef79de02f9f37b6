WITH topics(topic, patterns) AS (VALUES
    ('key_creation', ['admin_api_key_created', 'platform_api_key_created', 'api_key.created']),
    ('logins', ['sso_login_*', 'magic_link_login_*', 'login.succeeded', 'login.failed']),
    ('sso_access', ['org_sso_*', 'scim.*', 'sso_user.*']),
    ('compliance_access', ['admin_api_key_*', 'org_compliance_api_settings_updated']),
    ('rate_limits', ['platform_workspace_rate_limit_updated', 'rate_limit.updated']),
    ('downloads', ['platform_file_content_downloaded'])
)
SELECT DISTINCT vendor, event_id, topic, event_time, event_type, user_email
FROM {{audit_events}}
JOIN (SELECT topic, unnest(patterns) AS pattern FROM topics) ON event_type GLOB pattern
