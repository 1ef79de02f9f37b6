SELECT * FROM {{message_events}}
WHERE vendor = 'anthropic' AND event_type = 'compliance_api_accessed'
