SELECT * FROM {{costly_call_followups}}
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY event_time, event_id) = 1
