-- Stored telemetry with its attributes as a map in which the last entry of a key counts.
SELECT *,
    CASE WHEN time_unix_nano > 0 THEN make_timestamp(time_unix_nano // 1000) END AS event_time,
    map_from_entries(list_transform(
        list_distinct(list_transform(attributes, lambda entry: entry.key)),
        lambda name: list_filter(attributes, lambda entry: entry.key = name)[-1])) AS attribute
FROM agent_events
