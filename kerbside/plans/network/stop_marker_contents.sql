-- Each stop in the zone with its lines and its GeoJSON Feature, to be compared once parsed.
SELECT stop_id, stop_name, stop_lat, stop_lon,
    list_sort(list_distinct(list(line_label))) AS line_labels,
    len(line_labels)::INTEGER AS line_count,
    to_json({type: 'Feature', geometry: {type: 'Point', coordinates: [stop_lon, stop_lat]},
        properties: {stop_id: stop_id::VARCHAR, stop_name: coalesce(stop_name, ''),
            lines: line_labels}})::VARCHAR AS feature
FROM catalog_stops_dim LEFT JOIN catalog_bootstrap USING (stop_id)
WHERE in_scope
GROUP BY stop_id, stop_name, stop_lat, stop_lon
