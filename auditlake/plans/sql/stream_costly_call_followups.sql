SELECT * FROM {{costly_call_followups}}
