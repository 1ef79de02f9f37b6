WITH RECURSIVE answers AS MATERIALIZED (
    SELECT vendor, poll_id, request_cursor, TRY_CAST(body AS JSON) AS page,
        coalesce(json_type(page) = 'OBJECT', false) AS readable,
        coalesce((page -> 'has_more')::VARCHAR = 'true', false) AS has_more,
        page ->> if(vendor = 'openai_conversations', 'last_end_time', 'last_id') AS next
    FROM api_pages
    QUALIFY row_number() OVER (
        PARTITION BY vendor, poll_id, request_cursor ORDER BY fetched_at DESC, page_id DESC) = 1
), walk AS (
    SELECT DISTINCT vendor, poll_id, NULL::VARCHAR AS cursor, ['']::VARCHAR[] AS spent,
        0::BIGINT AS pages_read, 0::BIGINT AS elements, NULL::VARCHAR AS stop_reason
    FROM api_pages
    UNION ALL
    SELECT walk.vendor, walk.poll_id, next, list_append(spent, next),
        pages_read + if(readable, 1, 0),
        elements + if(readable, coalesce(json_array_length(page, '$.data'), 0), 0)::BIGINT,
        CASE
            WHEN readable IS NULL THEN 'missing_page'
            WHEN NOT readable THEN 'unreadable'
            WHEN NOT has_more THEN 'complete'
            WHEN next IS NULL OR list_contains(spent, next) THEN 'bad_cursor'
        END
    FROM walk
    LEFT JOIN answers ON answers.vendor = walk.vendor AND answers.poll_id = walk.poll_id
        AND request_cursor IS NOT DISTINCT FROM cursor
    WHERE stop_reason IS NULL
)
SELECT vendor, poll_id, pages_read, elements, stop_reason FROM walk WHERE stop_reason IS NOT NULL
