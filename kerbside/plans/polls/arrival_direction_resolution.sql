-- Every usable arrival with its line and direction.
SELECT ingest_id, position, stop_id, line_label, bus_id, destination, eta_seconds,
    datetime_polling, ingested_at, line_id, direction_id
FROM resolved_arrivals
