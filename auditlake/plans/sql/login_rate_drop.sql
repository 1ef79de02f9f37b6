WITH compared AS (
    SELECT hour, login_count,
        CASE WHEN count(*) OVER day_before = 24 THEN sum(login_count) OVER day_before / 24 END AS baseline
    FROM {{hourly_logins}}
    WINDOW day_before AS (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM compared
QUALIFY count(*) FILTER (login_count < baseline / 2) OVER (ORDER BY hour ROWS 2 PRECEDING) = 3
