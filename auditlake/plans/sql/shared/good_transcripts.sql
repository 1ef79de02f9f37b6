SELECT fetch_id, chat_id, make_timestamp(epoch_us(fetched_at)) AS ingest_time,
    TRY_CAST(body AS JSON) AS chat, json_extract(chat, '$.chat_messages[*]') AS messages,
    row_number() OVER (PARTITION BY chat_id ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_last
FROM chat_transcripts
WHERE status_code = 200 AND json_type(chat) = 'OBJECT'
