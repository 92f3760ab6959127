-- The polyline for each request, in the wanted direction or else the other.
WITH drawable AS (SELECT * FROM route_shapes_extract WHERE point_count >= 2)
SELECT request_id,
    CASE WHEN a.shape_key IS NOT NULL THEN 'found'
         WHEN b.shape_key IS NOT NULL THEN 'other_direction' ELSE 'none' END AS status,
    coalesce(a.shape_key, b.shape_key) AS shape_key, coalesce(a.points, b.points) AS points
FROM rider_requests r
LEFT JOIN drawable a ON a.line_label = trim(line_ref, $blanks)
    AND a.direction_id = coalesce(r.direction_id, 0)
LEFT JOIN drawable b ON b.line_label = trim(line_ref, $blanks)
    AND b.direction_id = if(coalesce(r.direction_id, 0) = 0, 1, 0)
WHERE intent = 'shape'
