WITH RECURSIVE creations AS MATERIALIZED (
    SELECT vendor, subject_api_key_id AS api_key_id, actor_api_key_id AS parent_key_id, user_email
    FROM {{audit_events}}
    WHERE subject_api_key_id IS NOT NULL AND event_type IN (
        'api_key_created', 'admin_api_key_created', 'platform_api_key_created', 'api_key.created')
    QUALIFY row_number() OVER (PARTITION BY vendor, api_key_id ORDER BY event_time, event_id) = 1
), descent AS (
    SELECT vendor, api_key_id, api_key_id AS root_key_id, 0::BIGINT AS depth, user_email AS root_email
    FROM creations AS child
    ANTI JOIN creations AS parent
        ON parent.vendor = child.vendor AND parent.api_key_id = child.parent_key_id
    UNION ALL
    SELECT child.vendor, child.api_key_id, root_key_id, depth + 1, root_email
    FROM descent
    JOIN creations AS child
        ON descent.vendor = child.vendor AND descent.api_key_id = child.parent_key_id
)
SELECT vendor, api_key_id, parent_key_id, root_key_id, depth, root_email
FROM creations LEFT JOIN descent USING (vendor, api_key_id)
