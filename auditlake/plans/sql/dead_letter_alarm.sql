SELECT deployment, vendor,
    time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(sampled_at))) AS period_start,
    max(depth) AS max_depth
FROM queue_depths
GROUP BY ALL
HAVING max_depth > 0
