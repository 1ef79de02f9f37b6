SELECT chat_id, listings, updated_at,
    CASE
        WHEN fetch_id IS NOT NULL THEN 'resolved'
        WHEN chat_id IN (SELECT chat_id FROM chat_transcripts) THEN 'failed'
        ELSE 'missing'
    END AS status,
    fetch_id, len(messages) AS message_count
FROM (
    SELECT chat_id, count(*) AS listings, max(updated_at) AS updated_at
    FROM {{chat_listings}}
    WHERE chat_id <> ''
    GROUP BY ALL)
LEFT JOIN (SELECT * FROM {{good_transcripts}} WHERE is_last) USING (chat_id)
