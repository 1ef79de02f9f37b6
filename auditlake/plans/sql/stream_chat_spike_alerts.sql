SELECT date_trunc('hour', event_time) AS hour, user_id, count(*) AS message_count,
    list_sort(list(ingest_time))[101] AS raised_at
FROM {{message_events}}
WHERE vendor = 'anthropic_chats' AND role = 'user'
GROUP BY ALL
HAVING message_count > 100
