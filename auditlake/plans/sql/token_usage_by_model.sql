WITH points AS (
    SELECT *, scope ->> 'name' AS name
    FROM {{pushed_items}}
    WHERE json_exists(scope, '$.sum') AND export_id IN (
        SELECT min(export_id) FROM otlp_exports WHERE endpoint = '/v1/metrics' GROUP BY body)
)
SELECT date_trunc('hour', event_time) AS hour, attribute['model'] AS model,
    sum(if(name = 'token.usage' AND attribute['type'] = 'input', value, 0)) AS input_tokens,
    sum(if(name = 'token.usage' AND attribute['type'] = 'output', value, 0)) AS output_tokens,
    sum(if(name = 'cost.usage', value, 0)) AS cost_usd,
    count(DISTINCT lower(attribute['user.email'])) AS users
FROM points
WHERE name IN ('token.usage', 'cost.usage') AND event_time IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
