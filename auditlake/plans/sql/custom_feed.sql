SELECT 'app' AS vendor, event_id::VARCHAR AS event_id, ts AS event_time, event_type,
    user_id::VARCHAR AS user_id, 'app_audit_log' AS product, ['vendor'] AS attribute_keys
FROM events
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY ts, event_type NULLS LAST, events.user_id NULLS LAST) = 1
