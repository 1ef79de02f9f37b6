SELECT attribute['user.email'] AS user_email, attribute['file.path'] AS file_path,
    count(*) AS access_count
FROM {{agent_records}}
WHERE attribute['event.name'] = 'file_access'
    AND event_time BETWEEN '2026-04-08 18:00' AND '2026-04-09 18:00'
GROUP BY ALL
