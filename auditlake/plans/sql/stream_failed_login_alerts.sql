SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS bin_start, vendor, user_email,
    count(*) AS failure_count
FROM {{audit_events}}
WHERE event_type IN ('sso_login_failed', 'magic_link_login_failed', 'login.failed')
GROUP BY ALL
HAVING failure_count > 5
