-- Bronze after the whole stream.
SELECT ingest_id, ingested_at, timezone('UTC', ingested_at)::DATE AS ingested_date,
    request_stop_id, payload_json
FROM bronze_poll_ingest
