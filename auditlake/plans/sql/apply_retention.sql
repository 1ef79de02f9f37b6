WITH days AS (
    SELECT vendor, make_timestamp(epoch_us(arrived))::DATE AS ingest_date, count(*) AS rows_before
    FROM (
        SELECT vendor, publish_time AS arrived FROM bus_messages
        UNION ALL
        SELECT 'cowork', received_at FROM agent_events)
    GROUP BY ALL
)
SELECT days.*,
    coalesce(retention_days, 365) > 0
        AND ingest_date + 1 + coalesce(retention_days, 365) <= DATE '2026-06-20' AS expired,
    if(expired, 0, rows_before) AS rows_after
FROM days LEFT JOIN feed_state USING (vendor)
