SELECT hour, user_id, message_count FROM {{stream_chat_spike_alerts}} ORDER BY message_count DESC
