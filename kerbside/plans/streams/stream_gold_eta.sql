-- The next bus of each line, from its stop's newest poll alone.
SELECT l.stop_id, l.line_id, l.line_label, coalesce(a.destination, headsign) AS destination,
    eta_seconds, eta_seconds IS NOT NULL AS has_upcoming_bus,
    is_terminus AND eta_seconds IS NULL AS origin_stop_notice,
    epoch($as_of) - epoch(p.datetime_polling) > 180 AS is_stale, p.datetime_polling AS updated_at
FROM parsed_polls p
JOIN lines_at_stops l ON l.stop_id = p.request_stop_id
LEFT JOIN resolved_arrivals a
    ON a.ingest_id = p.ingest_id AND a.stop_id = l.stop_id AND a.line_id = l.line_id
WHERE p.is_newest AND p.datetime_polling IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY l.stop_id, l.line_id ORDER BY eta_seconds NULLS LAST, bus_id, position) = 1
