-- Every reply of both sources once, with its source system and content hash.
SELECT ingest_id, ingested_at,
    if(resource_kind = 'servicealerts', 'GTFS_RT', 'OPERATOR_API') AS source_system,
    resource_kind, resource_key, http_status, api_code, api_description, payload,
    sha256(payload) AS content_sha256, 'Europe/Madrid' AS timezone_note
FROM (SELECT *, 1 AS origin FROM raw_arrivals UNION ALL SELECT *, 2 FROM raw_feeds)
QUALIFY row_number() OVER (PARTITION BY ingest_id, resource_kind, resource_key ORDER BY origin) = 1
