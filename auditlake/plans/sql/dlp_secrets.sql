SELECT record_id, event_time, attribute['user.email'] AS user_email, body
FROM {{agent_records}}
WHERE contains(body, 'AKIA') OR contains(body, 'ghp_')
