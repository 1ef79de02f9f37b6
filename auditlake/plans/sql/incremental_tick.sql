WITH windows AS (
    SELECT *, coalesce(
        watermark - INTERVAL 300 SECOND, TIMESTAMP '2026-04-10 23:00' - lookback) AS start
    FROM {{feed_settings}}
    WHERE vendor IN ('anthropic', 'openai')
), seen AS (
    SELECT vendor, event_time,
        row_number() OVER (PARTITION BY vendor, event_id ORDER BY arrival) = 1 AND NOT EXISTS (
            SELECT 1 FROM forwarded_ids AS ledger
            WHERE ledger.vendor = copies.vendor AND ledger.event_id = copies.event_id) AS is_new
    FROM {{landed_audit_copies}} AS copies
    JOIN windows USING (vendor)
    WHERE event_time BETWEEN if(vendor = 'openai', date_trunc('second', start), start)
            AND '2026-04-10 23:00'
        AND ingest_time <= '2026-04-10 23:00'
)
SELECT vendor, windows.watermark IS NULL AS first_run, count(*) FILTER (is_new) AS forwarded,
    count(*) FILTER (NOT is_new) AS skipped_duplicate,
    greatest(windows.watermark, max(event_time) FILTER (is_new)) AS watermark
FROM windows LEFT JOIN seen USING (vendor)
GROUP BY vendor, windows.watermark
