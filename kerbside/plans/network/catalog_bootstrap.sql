-- The scheduled combinations of stop, line and direction.
SELECT s.number AS stop_id, r.line_id, r.line_label,
    coalesce(bool_or(try_cast(regexp_extract(c.stop_sequence, $integer, 1) AS BIGINT) = 1), false)
        AS is_terminus,
    t.direction AS direction_id, DATE '2026-10-26' AS catalog_loaded_at
FROM gtfs_stop_times c
JOIN numbered_stops s ON s.stop_id = c.stop_id
JOIN directed_trips t ON t.trip_id = c.trip_id
JOIN route_labels r ON r.line_id = t.route_id
WHERE s.number IS NOT NULL AND t.direction IN (0, 1) AND trim(c.trip_id, $blanks) <> ''
GROUP BY s.number, r.line_id, r.line_label, t.direction
