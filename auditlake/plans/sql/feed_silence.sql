SELECT vendor, gap_start, coalesce(resumed, TIMESTAMP '2026-04-09 18:00') AS gap_end,
    resumed IS NULL AS still_open
FROM (
    SELECT vendor, event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY vendor ORDER BY event_time) AS resumed
    FROM {{message_events}}
    WHERE event_time <= '2026-04-09 18:00')
WHERE gap_end > gap_start + INTERVAL 6 HOUR
