WITH alerting AS (
    SELECT DISTINCT vendor, user_email, event_time, count(*) OVER (
        PARTITION BY vendor, user_email ORDER BY event_time RANGE INTERVAL 5 MINUTES PRECEDING
    ) AS failures
    FROM {{audit_events}}
    WHERE event_time BETWEEN '2026-04-09 12:00' AND '2026-04-09 18:00'
        AND event_type IN ('sso_login_failed', 'magic_link_login_failed', 'login.failed')
    QUALIFY failures > 5
), paused AS (
    SELECT *, event_time - lag(event_time) OVER (
        PARTITION BY vendor, user_email ORDER BY event_time) AS pause
    FROM alerting
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTES) OVER (
        PARTITION BY vendor, user_email ORDER BY event_time) AS burst
    FROM paused
)
SELECT vendor, user_email, min(event_time) AS first_alert, max(event_time) AS last_alert,
    max(failures) AS peak_failures
FROM numbered
GROUP BY vendor, user_email, burst
