SELECT vendor, event_id, make_timestamp(newest) AS event_time,
    row_number() OVER (PARTITION BY vendor ORDER BY newest DESC, event_id) <= 10000 AS within_cap
FROM (SELECT vendor, event_id, epoch_us(max(event_time)) AS newest FROM forwarded_ids GROUP BY ALL)
LEFT JOIN feed_state USING (vendor)
WHERE watermark IS NULL OR if(vendor IN ('anthropic', 'openai'),
    newest >= epoch_us(watermark) - 300000000,
    retention_days <= 0 OR newest >= epoch_us(watermark) - retention_days * 86400000000)
