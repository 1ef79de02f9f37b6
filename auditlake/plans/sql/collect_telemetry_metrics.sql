SELECT export_id, position, event_time, scope ->> 'name' AS name, scope ->> 'unit' AS unit,
    if(json_exists(scope, '$.sum'), 'sum', 'gauge') AS kind, value,
    attribute['user.email'] AS user_email, attribute_keys, resource_tags
FROM {{pushed_items}}
WHERE endpoint = '/v1/metrics'
