-- Each delivered event as it was first published.
SELECT * FROM {{message_copies}}
QUALIFY row_number() OVER (PARTITION BY vendor, event_id ORDER BY ingest_time, message_id) = 1
