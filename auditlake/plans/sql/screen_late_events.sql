WITH messages AS (
    SELECT DISTINCT message_id, bus_messages.vendor,
        make_timestamp(epoch_us(publish_time)) AS published, event_id, event_time,
        epoch_us(publish_time) // 300000000 AS bin
    FROM bus_messages LEFT JOIN {{message_copies}} USING (message_id)
), bins AS (
    SELECT vendor, bin, max(max(event_time) FILTER (event_time <= published)) OVER (
            PARTITION BY vendor ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 300 SECOND AS cutoff
    FROM messages
    GROUP BY vendor, bin
), screened AS (
    SELECT *, CASE
            WHEN event_id IS NULL THEN 'unusable'
            WHEN event_time > published + INTERVAL 300 SECOND THEN 'future'
            WHEN event_time < cutoff THEN 'late'
        END AS fault
    FROM messages JOIN bins USING (vendor, bin)
), compared AS (
    SELECT *, max(event_time) FILTER (fault IS NULL) OVER (
            PARTITION BY vendor, event_id ORDER BY published, message_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM screened
)
SELECT message_id, vendor, published AS publish_time, event_id, event_time, cutoff,
    coalesce(fault, 'duplicate') AS reason
FROM compared
WHERE fault IS NOT NULL OR earlier >= coalesce(cutoff, earlier)
