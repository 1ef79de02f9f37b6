WITH timed AS (
    SELECT *, if(vendor = 'openai_conversations', list_filter(
        json_extract(doc, ['$.record.created_at', '$.record.timestamp', '$.record.effective_at']),
        lambda value: NOT list_contains(unset, value::VARCHAR))[1], time_value) AS written
    FROM {{message_events}}
)
SELECT vendor AS _vendor, event_id, vendor || '_audit_log' AS _product,
    CASE
        WHEN json_type(written) = 'VARCHAR' THEN written ->> '$'
        WHEN written IS NOT NULL THEN strftime(event_time, '%Y-%m-%dT%H:%M:%SZ')
    END AS _time,
    if(vendor = 'openai_conversations',
        coalesce(nullif(event_type, ''), 'openai_compliance_log'), event_type) AS _event,
    raw AS event
FROM timed
