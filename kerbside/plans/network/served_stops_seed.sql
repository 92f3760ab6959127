-- The combinations of stop, line and direction that the operator serves in the zone.
SELECT e.stop_id::VARCHAR AS stop_id, p.line_id, p.path - 1 AS direction_id,
    coalesce(l.line_label, p.line_id) AS line_label,
    coalesce(nullif(trim(s.stop_name, $blanks), ''), e.name, '') AS stop_name,
    s.stop_lat, s.stop_lon, NULL::VARCHAR AS direction_text, l.name_b AS name_a, l.name_a AS name_b,
    e.position = 1 AS is_terminus, DATE '2026-10-26' AS catalog_loaded_at
FROM newest_paths p
JOIN listed_stops e USING (ingest_id)
JOIN catalog_stops_dim s ON s.stop_id = e.stop_id AND s.in_scope
LEFT JOIN catalog_lines_dim l ON l.line_id = p.line_id
QUALIFY row_number() OVER (PARTITION BY p.line_id, p.path, e.stop_id ORDER BY e.position) = 1
