SELECT * REPLACE (login_email AS user_email) FROM {{message_events}}
WHERE vendor = 'anthropic'
        AND event_type IN ('sso_login_failed', 'magic_link_login_failed', 'social_login_failed')
    OR vendor = 'openai' AND event_type IN ('login.failed', 'logout.failed')
