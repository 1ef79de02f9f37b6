SELECT record_id, event_time, attribute['tool.name'] AS tool_name,
    attribute['tool.parameters'] AS tool_parameters, attribute['tool.outcome'] AS tool_outcome
FROM {{agent_records}}
WHERE attribute['event.name'] = 'tool_call'
    AND attribute['user.email'] = 'svc.batch@veldrona.example'
