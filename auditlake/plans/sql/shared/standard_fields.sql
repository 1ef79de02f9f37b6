-- The usable rows of `payloads` (vendor, raw, ingest_time, fallback_id), with their fields.
WITH parsed AS (
    SELECT *, TRY_CAST(raw AS JSON) AS doc FROM payloads
), located AS (
    SELECT *,
        ['null', '""', '0', '0.0', '-0.0', 'false', '[]', '{}'] AS unset,
        CASE vendor
            WHEN 'anthropic' THEN doc -> 'id'
            WHEN 'openai' THEN doc -> 'id'
            WHEN 'anthropic_chats' THEN doc -> '$.message.id'
            WHEN 'openai_conversations' THEN coalesce(list_filter(
                json_extract(doc, ['$.record.id', '$.record.event_id', '$.record.message_id']),
                lambda value: NOT list_contains(unset, value::VARCHAR))[1], to_json(fallback_id))
        END AS id_value,
        CASE vendor
            WHEN 'anthropic' THEN doc -> 'created_at'
            WHEN 'openai' THEN doc -> 'effective_at'
            WHEN 'anthropic_chats' THEN doc -> '$.message.created_at'
            WHEN 'openai_conversations' THEN list_filter(
                json_extract(doc, [
                    '$.record.created_at', '$.record.timestamp', '$.record.effective_at',
                    '$.record.event_time', '$.list_entry.end_time', '$.list_entry.last_end_time']),
                lambda value: NOT list_contains(unset, value::VARCHAR))[1]
        END AS time_value
    FROM parsed
    WHERE json_type(doc) = 'OBJECT'
), fields AS (
    SELECT *,
        json_value(id_value, '$') ->> '$' AS event_id,
        CASE
            WHEN vendor = 'openai_conversations' AND time_value IS NULL THEN ingest_time
            WHEN vendor <> 'openai' AND regexp_full_match(
                time_value ->> '$', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(TRY_CAST(time_value ->> '$' AS TIMESTAMPTZ)))
            WHEN vendor LIKE 'openai%' AND json_type(time_value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY(make_timestamp(trunc(time_value::DOUBLE)::BIGINT * 1000000))
        END AS event_time,
        CASE vendor
            WHEN 'anthropic_chats' THEN 'claude_chat_message'
            WHEN 'openai_conversations' THEN json_value(doc, '$.list_entry.event_type') ->> '$'
            ELSE json_value(doc, '$.type') ->> '$'
        END AS event_type,
        CASE
            WHEN vendor = 'anthropic' THEN json_value(doc, '$.actor.type') ->> '$'
            WHEN vendor = 'openai' AND json_type(doc, '$.actor.session') = 'OBJECT' THEN 'session'
            WHEN vendor = 'openai' AND json_type(doc, '$.actor.api_key') = 'OBJECT' THEN 'api_key'
        END AS actor_type,
        CASE vendor
            WHEN 'anthropic' THEN json_value(doc, '$.actor.email_address')
            WHEN 'openai' THEN json_value(doc, '$.actor.session.user.email')
        END ->> '$' AS login_email,
        coalesce(login_email, CASE vendor
            WHEN 'openai' THEN json_value(doc, '$.actor.api_key.user.email')
            WHEN 'anthropic_chats' THEN json_value(doc, '$.chat.user.email_address')
        END ->> '$') AS user_email,
        CASE vendor
            WHEN 'anthropic' THEN json_value(doc, '$.actor.user_id') ->> '$'
            WHEN 'openai' THEN coalesce(
                json_value(doc, '$.actor.session.user.id') ->> '$',
                json_value(doc, '$.actor.api_key.user.id') ->> '$')
            WHEN 'anthropic_chats' THEN json_value(doc, '$.chat.user.id') ->> '$'
            ELSE json_value(doc, '$.record.user_id') ->> '$'
        END AS user_id,
        CASE vendor
            WHEN 'anthropic' THEN json_value(doc, '$.actor.api_key_id')
            WHEN 'openai' THEN json_value(doc, '$.actor.api_key.id')
        END ->> '$' AS actor_api_key_id,
        CASE vendor
            WHEN 'anthropic' THEN json_value(doc, '$.api_key_id')
            WHEN 'openai' THEN json_value(doc, '$."api_key.created".id')
        END ->> '$' AS subject_api_key_id,
        CASE vendor
            WHEN 'anthropic' THEN json_value(doc, '$.actor.ip_address')
            WHEN 'openai' THEN json_value(doc, '$.actor.session.ip_address')
        END ->> '$' AS source_ip,
        CASE vendor
            WHEN 'anthropic' THEN json_value(doc, '$.actor.user_agent')
        END ->> '$' AS user_agent,
        CASE vendor
            WHEN 'anthropic' THEN json_value(doc, '$.organization_id')
            WHEN 'anthropic_chats' THEN json_value(doc, '$.chat.organization_id')
        END ->> '$' AS organization_id,
        CASE vendor
            WHEN 'openai' THEN json_value(doc, '$.project.id')
            WHEN 'anthropic_chats' THEN json_value(doc, '$.chat.project_id')
        END ->> '$' AS project_id,
        CASE vendor
            WHEN 'anthropic' THEN json_value(doc, '$.claude_chat_id')
            WHEN 'anthropic_chats' THEN json_value(doc, '$.chat.id')
            WHEN 'openai_conversations' THEN json_value(doc, '$.record.conversation_id')
        END ->> '$' AS conversation_id,
        CASE vendor
            WHEN 'anthropic_chats' THEN json_value(doc, '$.message.role')
            WHEN 'openai_conversations' THEN json_value(doc, '$.record.role')
        END ->> '$' AS role,
        CASE vendor
            WHEN 'openai_conversations' THEN json_value(doc, '$.record.model')
        END ->> '$' AS model,
        CASE vendor
            WHEN 'anthropic_chats' THEN list_aggregate(list_transform(
                json_extract(doc, '$.message.content[*]'),
                lambda block: json_value(block, '$.text') ->> '$'), 'string_agg', chr(10))
            WHEN 'openai_conversations' THEN json_value(doc, '$.record.content') ->> '$'
        END AS content_text
    FROM located
)
SELECT * FROM fields WHERE event_id <> '' AND year(event_time) BETWEEN 1 AND 9999
