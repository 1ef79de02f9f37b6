SELECT vendor, make_timestamp(epoch_us(watermark)) AS watermark,
    to_minutes(coalesce(lookback_minutes, 60)) AS lookback
FROM unnest(['anthropic', 'openai', 'anthropic_chats', 'openai_conversations']) AS feeds(vendor)
LEFT JOIN feed_state USING (vendor)
