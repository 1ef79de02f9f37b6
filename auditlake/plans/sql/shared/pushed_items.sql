-- Every log record and metric point of every push, with the string values of its attributes.
WITH resources AS (
    SELECT export_id, endpoint, body, unnest(list) AS resource, generate_subscripts(list, 1) AS r
    FROM (
        SELECT *, CASE endpoint
            WHEN '/v1/logs' THEN json_extract(TRY_CAST(body AS JSON), '$.resourceLogs[*]')
            WHEN '/v1/metrics' THEN json_extract(TRY_CAST(body AS JSON), '$.resourceMetrics[*]')
        END AS list
        FROM otlp_exports)
), scopes AS (
    SELECT * EXCLUDE (list), unnest(list) AS scope, generate_subscripts(list, 1) AS s
    FROM (
        SELECT *, if(endpoint = '/v1/logs', json_extract(resource, '$.scopeLogs[*]'),
            json_extract(resource, '$.scopeMetrics[*].metrics[*]')) AS list
        FROM resources)
), items AS (
    SELECT * EXCLUDE (list), unnest(list) AS item, generate_subscripts(list, 1) AS i
    FROM (
        SELECT *, json_extract(scope, '$.logRecords[*]') || json_extract(scope, '$.sum.dataPoints[*]')
            || json_extract(scope, '$.gauge.dataPoints[*]') AS list
        FROM scopes)
), keyed AS (
    SELECT *,
        json_extract_string(item, '$.attributes[*].key') AS keys,
        json_extract_string(resource, '$.resource.attributes[*].key') AS resource_keys,
        TRY_CAST(item ->> 'timeUnixNano' AS BIGINT) AS nanos
    FROM items
    WHERE json_type(item) = 'OBJECT'
)
SELECT export_id, endpoint, body, scope, item,
    row_number() OVER (PARTITION BY export_id ORDER BY r, s, i) AS position,
    CASE WHEN nanos > 0 THEN make_timestamp(nanos // 1000) END AS event_time,
    coalesce(TRY_CAST(item ->> 'asInt' AS DOUBLE), TRY_CAST(item ->> 'asDouble' AS DOUBLE)) AS value,
    map_from_entries(list_transform(list_distinct(keys), lambda name: (name, list_filter(
        json_extract(item, '$.attributes[*]'),
        lambda entry: (entry ->> 'key') = name)[-1] ->> '$.value.stringValue'))) AS attribute,
    list_sort(list_filter(list_distinct(keys), lambda name: name NOT IN (
        'http.request.header.authorization',
        'http.request.header.proxy_authorization'))) AS attribute_keys,
    list_sort(['_vendor=anthropic', '_product=claude_cowork'] || list_distinct(list_transform(
        list_filter(resource_keys, lambda name: name NOT IN ('_vendor', '_product')),
        lambda name: name || '=' || (list_filter(
            json_extract(resource, '$.resource.attributes[*]'),
            lambda entry: (entry ->> 'key') = name)[-1] ->> '$.value.stringValue')))) AS resource_tags
FROM keyed
