WITH kept AS (
    SELECT event_id, json_extract(message, '$.files[*]') AS files
    FROM {{landed_chat_copies}}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
), entries AS (
    SELECT event_id, generate_subscripts(files, 1) AS position,
        json_value(unnest(files), '$.id') ->> '$' AS file_id,
        json_value(unnest(files), '$.filename') ->> '$' AS filename
    FROM kept
)
SELECT entries.*,
    CASE
        WHEN coalesce(entries.file_id, '') = '' THEN 'unchanged'
        WHEN content IS NULL THEN 'fetch_error'
        ELSE 'inlined'
    END AS outcome,
    CASE outcome WHEN 'inlined' THEN to_base64(content) END AS content_base64
FROM entries LEFT JOIN (SELECT DISTINCT * FROM chat_files) USING (file_id)
