-- The longest clipped and thinned shape of each label and direction in the zone.
WITH candidates AS (
    SELECT DISTINCT line_label, trim(t.shape_id, $blanks) AS shape_id,
        if(trim(coalesce(t.direction_id, ''), $blanks) = '', 0, direction) AS direction_id
    FROM directed_trips t JOIN catalog_lines_dim ON line_id = trim(route_id, $blanks) AND in_scope)
SELECT line_label || '_' || direction_id AS shape_key, line_label, direction_id, shape_id,
    len(points)::INTEGER AS point_count, points
FROM candidates JOIN thinned_shapes USING (shape_id)
WHERE is_clipped AND direction_id IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY shape_key ORDER BY point_count DESC, shape_id) = 1
