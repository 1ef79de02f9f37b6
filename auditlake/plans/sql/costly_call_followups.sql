SELECT record_id, lower(actions.user_email) AS user_email, calls.event_time AS call_time, cost_usd,
    event_id, actions.event_time, event_type
FROM {{priced_records}} AS calls
JOIN {{message_events}} AS actions
    ON lower(actions.user_email) = lower(calls.attribute['user.email'])
    AND actions.event_time BETWEEN calls.event_time AND calls.event_time + INTERVAL 300 SECOND
WHERE cost_usd > 1 AND vendor = 'anthropic'
    AND regexp_matches(event_type, '(api_key|workspace|skill)_')
