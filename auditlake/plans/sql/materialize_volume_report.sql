SELECT vendor, date_trunc('hour', event_time) AS hour, event_time::DATE AS report_date,
    count(*) AS event_count,
    max(max(ingest_time)) OVER (PARTITION BY report_date) >= '2026-04-08 00:00' AS refreshed
FROM {{message_events}}
GROUP BY 1, 2, 3
