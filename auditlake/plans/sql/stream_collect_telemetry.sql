SELECT endpoint, date_trunc('hour', event_time) AS hour, count(*) AS record_count,
    count(*) FILTER (len(attribute_keys) < cardinality(attribute)) AS scrubbed_count
FROM {{pushed_items}}
GROUP BY ALL
