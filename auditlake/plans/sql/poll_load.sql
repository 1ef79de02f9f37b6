SELECT deployment, vendor, date_trunc('hour', make_timestamp(epoch_us(started_at))) AS hour,
    count(*) AS runs, count(*) FILTER (duration_ms > 300000) AS overruns,
    max(duration_ms) AS longest_ms, sum(duration_ms) / 3600000 AS busy_share
FROM (SELECT DISTINCT * FROM poll_runs)
GROUP BY ALL
