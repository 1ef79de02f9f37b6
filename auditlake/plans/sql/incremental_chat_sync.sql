WITH updated AS (
    SELECT DISTINCT chat_id, coalesce(
        watermark - INTERVAL 300 SECOND, TIMESTAMP '2026-04-10 23:00' - lookback) AS start
    FROM {{chat_listings}}
    JOIN {{feed_settings}} ON vendor = 'anthropic_chats'
    WHERE updated_at BETWEEN start AND '2026-04-10 23:00'
)
SELECT event_id, chat_id, event_time, event_time < start AS before_window
FROM {{landed_chat_copies}}
JOIN updated USING (chat_id)
ANTI JOIN forwarded_ids USING (vendor, event_id)
WHERE is_last
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
