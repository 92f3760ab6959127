-- Bus rows in the zone, and rows for served lines without a bus, once per row key.
WITH buses AS (
    SELECT stop_id::VARCHAR AS stop_id, line_id, direction_id, datetime_polling, line_label,
        ingested_at, ingest_id, bus_id, destination, eta_seconds, position, coordinates
    FROM resolved_arrivals JOIN catalog_stops_dim USING (stop_id)
    WHERE in_scope),
expected AS (
    SELECT stop_id, line_id, direction_id, datetime_polling, line_label, ingested_at, ingest_id
    FROM parsed_polls JOIN served_stops_seed ON stop_id = request_stop_id::VARCHAR
    WHERE datetime_polling IS NOT NULL)
SELECT *, sha256(concat(stop_id, '|', line_id, '|', direction_id, '|', bus_id, '|',
    strftime(timezone('UTC', datetime_polling), '%Y-%m-%dT%H:%M:%S'))) AS _rk
FROM (
    SELECT * FROM buses
    UNION ALL BY NAME
    SELECT * FROM expected ANTI JOIN buses USING (stop_id, line_id, direction_id, datetime_polling))
QUALIFY row_number() OVER (
    PARTITION BY _rk ORDER BY ingested_at, eta_seconds NULLS LAST, ingest_id, position) = 1
