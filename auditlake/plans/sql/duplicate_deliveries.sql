SELECT vendor, event_id, count(*) AS row_count, count(DISTINCT message_id) AS message_count,
    count(DISTINCT raw) AS payload_versions,
    min(ingest_time) AS first_published, max(ingest_time) AS last_published
FROM {{message_copies}}
GROUP BY ALL
HAVING row_count > 1
