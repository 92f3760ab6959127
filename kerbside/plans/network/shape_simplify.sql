-- Each whole shape without the points that lie almost on the last point kept.
SELECT shape_id, total_points, len(points)::INTEGER AS point_count, points
FROM thinned_shapes
WHERE NOT is_clipped
