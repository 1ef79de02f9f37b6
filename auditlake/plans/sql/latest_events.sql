SELECT vendor,
    row_number() OVER (PARTITION BY vendor ORDER BY event_time DESC, event_id) AS position,
    event_id, event_time, event_type
FROM {{message_events}}
QUALIFY position <= 10
