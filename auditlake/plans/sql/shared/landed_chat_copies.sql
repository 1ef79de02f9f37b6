-- The usable messages of listed chats, numbered in order of arrival.
WITH messages AS (
    SELECT * EXCLUDE (messages), unnest(messages) AS message,
        generate_subscripts(messages, 1) AS position
    FROM {{good_transcripts}}
    WHERE chat_id IN (SELECT chat_id FROM {{chat_listings}})
), payloads AS (
    SELECT * EXCLUDE (chat), 'anthropic_chats' AS vendor, NULL AS fallback_id,
        json_object('chat', json_merge_patch(chat, '{"chat_messages": null}'), 'message', message) AS raw
    FROM messages
)
SELECT *, row_number() OVER (ORDER BY ingest_time, fetch_id, position) AS arrival
FROM {{standard_fields}}
