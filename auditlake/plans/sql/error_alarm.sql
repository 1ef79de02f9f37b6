SELECT deployment, vendor,
    time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(started_at))) AS period_start,
    count(DISTINCT run_id) FILTER (status <> 'success') AS failed_runs,
    count(DISTINCT run_id) AS total_runs
FROM poll_runs
GROUP BY ALL
HAVING failed_runs > 0
