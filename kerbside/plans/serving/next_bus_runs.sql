-- The next-bus rows as run 1 computes them five minutes early, and as run 2 does from all polls.
WITH runs(run, as_of, landed_before) AS (
    VALUES (1, $as_of - INTERVAL 5 MINUTE, $as_of - INTERVAL 5 MINUTE), (2, $as_of, 'infinity')),
newest AS (
    SELECT runs.*, request_stop_id AS stop_id, datetime_polling AS updated_at
    FROM runs JOIN parsed_polls ON ingested_at < landed_before
    QUALIFY row_number() OVER (
        PARTITION BY run, request_stop_id ORDER BY ingested_at DESC, ingest_id DESC) = 1)
SELECT n.stop_id, l.line_id, l.line_label,
    coalesce(nullif(o.destination, ''), headsign) AS destination, eta_seconds,
    eta_seconds IS NOT NULL AS has_upcoming_bus,
    is_terminus AND eta_seconds IS NULL AS origin_stop_notice,
    epoch(as_of) - epoch(updated_at) > 180 AS is_stale, updated_at, run AS written_by_run
FROM newest n
JOIN lines_at_stops l USING (stop_id)
LEFT JOIN silver_observations_load o ON o.stop_id = n.stop_id AND o.line_id = l.line_id
    AND o.datetime_polling = updated_at AND o.ingested_at < landed_before
WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run, n.stop_id, l.line_id ORDER BY eta_seconds NULLS LAST, bus_id) = 1
