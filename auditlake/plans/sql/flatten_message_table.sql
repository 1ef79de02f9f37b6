SELECT vendor, event_id, event_time, ingest_time, event_type, actor_type, user_email, user_id,
    actor_api_key_id, source_ip, user_agent, organization_id, project_id, conversation_id, role,
    model, content_text
FROM {{message_events}}
