-- Each arrival call that was refused or got no reply.
SELECT DISTINCT ingest_id, ingested_at, resource_key AS requested_stop, http_status, api_code,
    api_description
FROM raw_arrivals
WHERE resource_kind = 'arrives' AND api_code IS DISTINCT FROM '00'
