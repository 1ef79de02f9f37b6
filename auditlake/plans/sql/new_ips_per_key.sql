WITH reads AS {{api_reads}}
SELECT actor_api_key_id AS api_key_id, source_ip, min(event_time) AS first_seen,
    count(*) AS request_count
FROM reads
ANTI JOIN (
    SELECT * FROM reads WHERE event_time >= '2026-03-03 18:00' AND event_time < '2026-04-02 18:00'
) USING (actor_api_key_id, source_ip)
WHERE event_time BETWEEN '2026-04-02 18:00' AND '2026-04-09 18:00'
    AND actor_api_key_id IS NOT NULL AND source_ip IS NOT NULL
GROUP BY ALL
