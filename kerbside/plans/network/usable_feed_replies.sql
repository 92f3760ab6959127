-- The successful replies of the other sources whose payload is a JSON object.
SELECT DISTINCT ingest_id, ingested_at, resource_kind, resource_key,
    try_cast(payload AS JSON) AS body
FROM raw_feeds
WHERE http_status = 200 AND (api_code = '00' OR resource_kind = 'servicealerts')
    AND json_type(body) = 'OBJECT'
