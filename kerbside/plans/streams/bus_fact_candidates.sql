-- Every arrival in the zone under its row key; the stream stores any one of them for each key.
SELECT DISTINCT
    sha256(concat(stop_id, '|', line_id, '|', direction_id, '|', bus_id, '|', time_text)) AS _rk,
    stop_id::VARCHAR AS stop_id, line_id, direction_id, bus_id, datetime_polling,
    line_id IS NOT NULL AS map_ok, line_label, eta_seconds, ingested_at
FROM resolved_arrivals JOIN catalog_stops_dim USING (stop_id)
WHERE in_scope
