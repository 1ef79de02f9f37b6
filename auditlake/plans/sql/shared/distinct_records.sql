-- Standardized telemetry, but for `event_id`, whose form is the library's own.
SELECT min(record_id) AS record_id, 'cowork' AS vendor, min(event_time) AS event_time,
    make_timestamp(epoch_us(min(received_at))) AS ingest_time,
    min(attribute['event.name']) AS event_type, min(attribute['user.email']) AS user_email,
    min(attribute['prompt.id']) AS correlation_id, body AS content_text, count(*) AS copies
FROM {{agent_records}}
GROUP BY time_unix_nano, body, attributes, resource, scope_name
