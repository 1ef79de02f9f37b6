SELECT vendor, date_trunc('hour', ingest_time) AS batch_hour, count(*) AS event_count,
    1::BIGINT AS attempts, 'delivered' AS outcome
FROM {{message_events}}
GROUP BY ALL
