-- The poll facts with their catalogue attributes and day type.
SELECT _rk, stop_id, line_id, f.line_label, direction_id, bus_id, destination, eta_seconds,
    datetime_polling, ingested_at, stop_name, stop_lat, stop_lon, direction_text, name_a, name_b,
    is_terminus, catalog_loaded_at, day_type, line_id IS NOT NULL AS map_ok
FROM kept_poll_facts f
LEFT JOIN served_stops_seed USING (stop_id, line_id, direction_id)
LEFT JOIN service_calendar_load ON service_date = timezone('Europe/Madrid', datetime_polling)::DATE
