WITH firsts AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ingest_time) AS tick
    FROM {{landed_audit_copies}}
    QUALIFY row_number() OVER (PARTITION BY vendor, event_id ORDER BY arrival) = 1
)
SELECT vendor, event_id, event_time, ingest_time AS fetched_at,
    max(event_time) FILTER (event_time <= ingest_time) OVER (
        PARTITION BY vendor ORDER BY tick
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 5 MINUTE PRECEDING) AS watermark
FROM firsts
QUALIFY event_time < watermark - INTERVAL 300 SECOND
