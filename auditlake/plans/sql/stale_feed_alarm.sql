WITH periods AS (
    SELECT deployment, vendor, unnest(
        range(TIMESTAMP '2026-04-10 00:25', TIMESTAMP '2026-04-11', INTERVAL 5 MINUTE)) AS period_start
    FROM (SELECT DISTINCT deployment, vendor FROM poll_runs)
), successes AS (
    SELECT deployment, vendor, make_timestamp(epoch_us(started_at)) AS last_success
    FROM poll_runs
    WHERE status = 'success'
)
SELECT periods.*, last_success
FROM periods
ASOF LEFT JOIN successes
    ON periods.deployment = successes.deployment AND periods.vendor = successes.vendor
    AND period_start + INTERVAL 5 MINUTE > last_success
WHERE last_success IS NULL OR last_success < period_start - INTERVAL 25 MINUTE
