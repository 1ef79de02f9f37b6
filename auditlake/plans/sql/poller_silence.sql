SELECT gap_start, coalesce(resumed, TIMESTAMP '2026-04-09 18:00') AS gap_end,
    resumed IS NULL AS still_open
FROM (
    SELECT event_time AS gap_start, lead(event_time) OVER (ORDER BY event_time) AS resumed
    FROM {{api_reads}}
    WHERE actor_api_key_id = 'apikey_veldrona_poller' AND event_time <= '2026-04-09 18:00')
WHERE gap_end > gap_start + INTERVAL 1 HOUR
