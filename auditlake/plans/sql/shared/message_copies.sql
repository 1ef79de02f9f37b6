-- Every usable row of the message table, repeats included.
WITH payloads AS (
    SELECT vendor, data AS raw, make_timestamp(epoch_us(publish_time)) AS ingest_time,
        message_id, message_id AS fallback_id
    FROM bus_messages
)
SELECT * FROM {{standard_fields}}
