SELECT event_id, event_time, user_email, organization_id, content_text
FROM {{message_events}}
WHERE vendor = 'anthropic_chats' AND role = 'user'
    AND regexp_matches(content_text, '\b\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}\b')
