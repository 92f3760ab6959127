-- Each successful arrival call for a numbered stop, once.
SELECT DISTINCT ingest_id, ingested_at, 'arrives' AS endpoint,
    try_cast(regexp_extract(resource_key, $integer, 1) AS BIGINT) AS request_stop_id,
    api_code, api_description, payload AS payload_json
FROM raw_arrivals
WHERE resource_kind = 'arrives' AND api_code = '00' AND request_stop_id IS NOT NULL
