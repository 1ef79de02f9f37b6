SELECT json_value(element, '$.id') ->> '$' AS chat_id,
    make_timestamp(epoch_us(TRY_CAST(element ->> 'updated_at' AS TIMESTAMPTZ))) AS updated_at
FROM {{page_elements}}
WHERE vendor = 'anthropic_chats'
