WITH everything AS (
    SELECT lower(user_email) AS user_email, event_time, vendor, event_id, event_type
    FROM {{message_events}}
    UNION ALL
    SELECT lower(attribute['user.email']), event_time, 'cowork', record_id::VARCHAR,
        attribute['event.name']
    FROM {{agent_records}}
)
SELECT user_email,
    row_number() OVER (PARTITION BY user_email ORDER BY event_time, vendor, event_id) AS position,
    event_time, vendor, event_id, event_type
FROM everything
WHERE user_email IS NOT NULL AND event_time IS NOT NULL
