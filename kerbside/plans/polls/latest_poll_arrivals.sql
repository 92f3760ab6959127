-- The arrivals of each stop's newest poll.
SELECT p.request_stop_id, coalesce(position, 0) AS position, ingest_id, p.ingested_at, line_label,
    bus_id, destination, floor(eta_seconds / 60)::INTEGER AS eta_minutes
FROM parsed_polls p LEFT JOIN listed_arrivals USING (ingest_id)
WHERE p.is_newest
