WITH firsts AS (
    SELECT * FROM {{landed_audit_copies}}
    QUALIFY row_number() OVER (PARTITION BY vendor, event_id ORDER BY arrival) = 1
)
SELECT vendor, login_email AS user_email, source_ip, event_type, count(*) AS failure_count,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM firsts
WHERE event_time BETWEEN '2026-04-10 00:00' AND '2026-04-11 00:00'
    AND if(vendor = 'anthropic',
        event_type IN ('sso_login_failed', 'magic_link_login_failed', 'social_login_failed'),
        event_type IN ('login.failed', 'logout.failed'))
GROUP BY ALL
ORDER BY failure_count DESC, 1, 2 NULLS LAST, 3 NULLS LAST, 4
LIMIT 200
