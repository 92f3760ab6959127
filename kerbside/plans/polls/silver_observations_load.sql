-- The arrivals of known lines, once per row key.
SELECT _rk, stop_id, line_id, line_label, bus_id, coalesce(destination, '') AS destination,
    eta_seconds, datetime_polling, ingested_at
FROM resolved_arrivals
WHERE line_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY _rk ORDER BY ingested_at, eta_seconds NULLS LAST, ingest_id, position) = 1
