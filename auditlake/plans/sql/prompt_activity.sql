SELECT attribute['prompt.id'] AS prompt_id, record_id, records.event_time AS record_time, body,
    lower(chats.user_email) AS user_email, event_id, chats.event_time, conversation_id AS chat_id
FROM {{agent_records}} AS records
JOIN {{message_events}} AS chats ON lower(chats.user_email) = lower(attribute['user.email'])
WHERE vendor = 'anthropic' AND contains(event_type, 'claude_chat_')
    AND attribute['prompt.id'] = (
        SELECT attribute['prompt.id'] FROM {{priced_records}}
        WHERE attribute['prompt.id'] IS NOT NULL
        ORDER BY cost_usd DESC, record_id
        LIMIT 1)
