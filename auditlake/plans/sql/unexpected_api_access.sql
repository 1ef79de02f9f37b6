SELECT event_id, event_time, actor_api_key_id, source_ip, user_agent,
    NOT coalesce(regexp_full_match(source_ip, '\d{1,3}(\.\d{1,3}){3}') AND (
        octets BETWEEN [192, 0, 2, 0] AND [192, 0, 2, 63]
        OR octets BETWEEN [198, 51, 100, 0] AND [198, 51, 100, 255]), false) AS unexpected_ip,
    user_agent IS DISTINCT FROM 'log-poller/2.0' AS unexpected_agent
FROM (SELECT *, TRY_CAST(string_split(source_ip, '.') AS INT[]) AS octets FROM {{api_reads}})
WHERE unexpected_ip OR unexpected_agent
