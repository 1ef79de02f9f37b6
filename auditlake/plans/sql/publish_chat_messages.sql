WITH firsts AS (
    SELECT event_id, ingest_time, list_transform(
        json_extract(doc, [
            '$.chat.id', '$.chat.organization_id', '$.chat.project_id', '$.chat.user.id',
            '$.message.role']),
        lambda value: CASE json_type(value) WHEN 'VARCHAR' THEN value ->> '$' END) AS strings
    FROM {{landed_chat_copies}}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
)
SELECT event_id, ingest_time AS publish_time, left(strings[1], 128) AS chat_id,
    left(strings[2], 64) AS organization_id, left(strings[3], 128) AS project_id,
    left(strings[4], 256) AS actor_user_id, left(strings[5], 32) AS message_role
FROM firsts
