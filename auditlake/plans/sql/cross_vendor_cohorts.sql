SELECT if(count(DISTINCT vendor) = 2, 'both', min(vendor) || '_only') AS cohort,
    lower(user_email) AS user_email
FROM {{audit_events}}
WHERE event_time BETWEEN '2026-04-02 18:00' AND '2026-04-09 18:00' AND user_email IS NOT NULL
GROUP BY 2
ORDER BY 1, 2
