SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS bin_start, actor_api_key_id AS api_key_id,
    count(*) AS request_count
FROM {{api_reads}}
GROUP BY ALL
