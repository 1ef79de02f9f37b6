SELECT vendor, event_id, event_time, conversation_id, role, model, content_text
FROM {{message_events}}
WHERE vendor = 'anthropic_chats' AND user_email = 'svc.batch@veldrona.example'
    OR vendor = 'openai_conversations' AND user_id = 'user-svcbatch'
ORDER BY event_time DESC
