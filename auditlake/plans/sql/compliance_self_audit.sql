SELECT date_trunc('hour', event_time) AS hour, count(*) AS request_count,
    count(DISTINCT actor_api_key_id) AS distinct_keys, count(DISTINCT source_ip) AS distinct_ips,
    list_sort(list_distinct(list(actor_api_key_id))) AS api_key_ids
FROM {{api_reads}}
WHERE event_time BETWEEN '2026-04-02 18:00' AND '2026-04-09 18:00'
GROUP BY ALL
ORDER BY hour DESC
