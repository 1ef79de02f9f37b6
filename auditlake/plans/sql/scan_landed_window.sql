SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY event_time, event_id) AS position
FROM (
    SELECT vendor, event_id, event_time, event_type
    FROM {{landed_audit_copies}}
    WHERE event_time BETWEEN '2026-04-10 00:00' AND '2026-04-11 00:00'
    QUALIFY row_number() OVER (PARTITION BY vendor, event_id ORDER BY arrival) = 1)
