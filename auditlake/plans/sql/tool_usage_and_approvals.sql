WITH uses AS (
    SELECT *, attribute['event.name'] = 'tool_call' AS is_call,
        list_filter(resource, lambda entry: entry.key = 'organization.id')[-1].value
            AS organization_id,
        TRY_CAST(regexp_extract(attribute['duration.ms'], '^-?\d{1,12}(\.\d+)?$') AS DOUBLE)
            AS duration
    FROM {{agent_records}}
    WHERE attribute['event.name'] IN ('tool_call', 'tool_decision')
)
SELECT organization_id, event_time::DATE AS day, attribute['tool.name'] AS tool_name,
    count(*) FILTER (is_call) AS calls,
    count(*) FILTER (is_call AND attribute['tool.outcome'] = 'failure') AS failures,
    count(*) FILTER (NOT is_call AND attribute['decision'] = 'approved') AS approved,
    count(*) FILTER (NOT is_call AND attribute['decision'] = 'rejected') AS rejected,
    count(*) FILTER (NOT is_call AND attribute['decision'] = 'auto') AS auto_permitted,
    count(DISTINCT lower(attribute['user.email'])) AS users,
    avg(duration) FILTER (is_call) AS mean_duration_ms,
    max(duration) FILTER (is_call) AS max_duration_ms
FROM uses
GROUP BY ALL
