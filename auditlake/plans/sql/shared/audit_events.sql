SELECT * FROM {{message_events}} WHERE vendor IN ('anthropic', 'openai')
