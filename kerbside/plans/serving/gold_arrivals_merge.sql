-- The two next buses of each served stop, line and direction.
SELECT stop_id, line_id, direction_id,
    any_value(destination) FILTER (slot = 1 AND eta_seconds IS NOT NULL) AS destination,
    any_value(eta_seconds) FILTER (slot = 1) AS eta_seconds_1,
    any_value(bus_id) FILTER (slot = 1 AND eta_seconds IS NOT NULL) AS bus_id_1,
    any_value(eta_seconds) FILTER (slot = 2) AS eta_seconds_2,
    any_value(bus_id) FILTER (slot = 2 AND eta_seconds IS NOT NULL) AS bus_id_2,
    eta_seconds_1 IS NOT NULL AS has_upcoming_bus,
    coalesce(epoch($as_of) - epoch(max(datetime_polling)) > 180, true) AS is_stale,
    is_terminus AND eta_seconds_1 IS NULL AS origin_stop_notice,
    coalesce(max(datetime_polling), TIMESTAMPTZ '2026-10-26 00:00:00Z') AS updated_at
FROM served_stops_seed LEFT JOIN latest_poll_slots USING (stop_id, line_id, direction_id)
GROUP BY stop_id, line_id, direction_id, is_terminus
