SELECT record_id, kept AS attributes, coalesce(len(attributes) - len(kept), 0) AS removed
FROM (
    SELECT *, list_filter(attributes, lambda entry: NOT coalesce(
        regexp_matches(regexp_replace(entry.key, '[^\x00-\x7f]', '?', 'g'),
            '^http\.request\.header\.|password|secret', 'i'), false)) AS kept
    FROM agent_events)
