SELECT if(vendor IN ('anthropic', 'openai'), 'Internal', 'Restricted') AS classification, vendor,
    ingest_time::DATE AS ingest_date, count(*) AS event_count
FROM (
    SELECT vendor, ingest_time FROM {{message_events}}
    UNION ALL
    SELECT 'cowork', make_timestamp(epoch_us(received_at)) FROM agent_events)
GROUP BY ALL
