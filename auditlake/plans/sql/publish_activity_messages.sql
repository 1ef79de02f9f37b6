WITH firsts AS (
    SELECT event_id, ingest_time, list_transform(
        json_extract(doc, [
            '$.type', '$.organization_id', '$.actor.type', '$.actor.user_id', '$.actor.api_key_id']),
        lambda value: CASE json_type(value) WHEN 'VARCHAR' THEN value ->> '$' END) AS strings
    FROM {{landed_audit_copies}}
    WHERE vendor = 'anthropic'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
)
SELECT event_id, ingest_time AS publish_time, left(strings[1], 256) AS activity_type,
    left(strings[2], 64) AS organization_id, left(strings[3], 64) AS actor_type,
    left(strings[4], 256) AS actor_user_id,
    CASE WHEN strings[4] IS NULL THEN left(strings[5], 256) END AS actor_api_key_id
FROM firsts
