-- The usable elements of both audit feeds' pages, numbered in order of arrival.
WITH payloads AS (
    SELECT *, element::VARCHAR AS raw, NULL AS fallback_id
    FROM {{page_elements}}
    WHERE vendor IN ('anthropic', 'openai')
)
SELECT *, row_number() OVER (ORDER BY ingest_time, page_id, position) AS arrival
FROM {{standard_fields}}
