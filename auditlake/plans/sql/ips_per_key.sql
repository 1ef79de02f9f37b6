SELECT actor_api_key_id AS api_key_id, count(DISTINCT source_ip) AS distinct_ips,
    count(*) AS request_count
FROM {{api_reads}}
GROUP BY ALL
