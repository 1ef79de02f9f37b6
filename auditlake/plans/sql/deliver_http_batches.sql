WITH RECURSIVE sized AS MATERIALIZED (
    SELECT vendor, events.event_id,
        row_number() OVER (PARTITION BY vendor ORDER BY event_time, events.event_id) AS position,
        strlen(to_json({_vendor: _vendor, _product: _product, _time: _time, _event: _event}))
            + strlen(',"event":' || event) AS envelope_bytes
    FROM {{message_events}} AS events
    JOIN {{delivery_envelopes}} AS envelopes
        ON vendor = _vendor AND events.event_id = envelopes.event_id
), packed AS (
    SELECT *, 1::BIGINT AS batch_no, envelope_bytes AS filled FROM sized WHERE position % 1000 = 1
    UNION ALL
    SELECT next.*, batch_no + (filled + next.envelope_bytes > 4194304)::INT,
        next.envelope_bytes + if(filled + next.envelope_bytes > 4194304, 0, filled)
    FROM packed
    JOIN sized AS next ON next.vendor = packed.vendor AND next.position = packed.position + 1
    WHERE next.position % 1000 <> 1
)
SELECT vendor, event_id, position, (position - 1) // 1000 + 1 AS flush_no, batch_no, envelope_bytes
FROM packed
