SELECT * FROM (
    SELECT 'failed_login_burst' AS rule, vendor, user_email AS subject, bin_start,
        failure_count AS event_count
    FROM {{stream_failed_login_alerts}}
    UNION ALL
    SELECT 'chat_spike', 'anthropic_chats', user_id, hour, message_count FROM {{chat_volume_spikes}}
    UNION ALL
    SELECT 'posture_change', 'anthropic', organization_id, event_time::DATE::TIMESTAMP, count(*)
    FROM {{compliance_setting_changes}}
    GROUP BY ALL)
WHERE subject IS NOT NULL
