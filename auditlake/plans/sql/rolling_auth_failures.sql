SELECT user_email, min(event_time) AS first_alert, max(event_time) AS last_alert,
    max(failures) AS peak_failures
FROM (
    SELECT user_email, event_time, count(*) OVER (
        PARTITION BY user_email ORDER BY event_time RANGE INTERVAL 1 HOUR PRECEDING) AS failures
    FROM {{auth_failures}}
    WHERE user_email IS NOT NULL)
WHERE failures >= 5
GROUP BY ALL
