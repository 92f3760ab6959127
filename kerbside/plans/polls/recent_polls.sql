-- The ten newest polls.
SELECT (row_number() OVER (ORDER BY ingested_at DESC, ingest_id DESC))::INTEGER AS recency,
    ingest_id, ingested_at, request_stop_id, arrivals
FROM parsed_polls
QUALIFY recency <= 10
