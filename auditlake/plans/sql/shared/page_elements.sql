SELECT vendor, page_id, make_timestamp(epoch_us(fetched_at)) AS ingest_time,
    unnest(elements) AS element, generate_subscripts(elements, 1) AS position
FROM (SELECT *, json_extract(TRY_CAST(body AS JSON), '$.data[*]') AS elements FROM api_pages)
