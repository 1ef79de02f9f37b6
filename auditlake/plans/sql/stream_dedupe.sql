SELECT vendor, event_id, message_id, ingest_time AS publish_time, event_time FROM {{message_events}}
