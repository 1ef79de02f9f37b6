SELECT attribute['prompt.id'] AS prompt_id, count(*) AS event_count,
    count(*) FILTER (attribute['event.name'] = 'tool_call') AS tool_calls,
    count(*) FILTER (attribute['event.name'] = 'file_access') AS file_accesses,
    coalesce(sum(TRY_CAST(
        regexp_extract(attribute['tokens.input'], '^-?\d{1,12}$') AS BIGINT)), 0)::BIGINT AS input_tokens,
    coalesce(sum(TRY_CAST(
        regexp_extract(attribute['tokens.output'], '^-?\d{1,12}$') AS BIGINT)), 0)::BIGINT AS output_tokens,
    coalesce(sum(TRY_CAST(
        regexp_extract(attribute['cost.usd'], '^-?\d{1,12}(\.\d+)?$') AS DECIMAL(19, 6))),
        0)::DECIMAL(28, 6) AS cost_usd,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM {{agent_records}}
WHERE prompt_id IS NOT NULL
GROUP BY ALL
