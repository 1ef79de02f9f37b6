SELECT export_id, position, event_time, scope ->> '$.scope.name' AS scope_name,
    attribute['event.name'] AS event_name, attribute['user.email'] AS user_email,
    item ->> '$.body.stringValue' AS body_text, attribute_keys, resource_tags
FROM {{pushed_items}}
WHERE endpoint = '/v1/logs'
