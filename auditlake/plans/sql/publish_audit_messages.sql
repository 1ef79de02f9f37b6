WITH firsts AS (
    SELECT event_id, ingest_time, actor_type, list_transform(
        json_extract(doc, ['$.type', '$.project.id', '$.actor.session.user.id', '$.actor.api_key.id']),
        lambda value: CASE json_type(value) WHEN 'VARCHAR' THEN value ->> '$' END) AS strings
    FROM {{landed_audit_copies}}
    WHERE vendor = 'openai'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
)
SELECT event_id, ingest_time AS publish_time, left(strings[1], 256) AS activity_type,
    left(strings[2], 64) AS project_id, actor_type,
    CASE actor_type WHEN 'session' THEN left(strings[3], 256) END AS actor_user_id,
    CASE actor_type WHEN 'api_key' THEN left(strings[4], 256) END AS actor_api_key_id
FROM firsts
