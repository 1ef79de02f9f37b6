SELECT vendor, date_trunc('hour', arrival) AS hour, count(*) AS message_count
FROM (SELECT vendor, make_timestamp(epoch_us(publish_time)) AS arrival FROM bus_messages)
WHERE arrival BETWEEN '2026-04-02 18:00' AND '2026-04-09 18:00'
GROUP BY ALL
ORDER BY hour DESC, vendor
