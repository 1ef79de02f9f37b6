SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS bin_start, count(*) AS request_count,
    count(*) FILTER (actor_api_key_id = 'apikey_veldrona_poller') AS own_key_count
FROM {{api_reads}}
GROUP BY ALL
