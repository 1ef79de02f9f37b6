SELECT hour, other_events FROM {{hourly_logins}} WHERE login_count = 0
