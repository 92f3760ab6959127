-- Every shape thinned, once whole and once after clipping.
WITH given AS (
    SELECT shape AS shape_id, false AS is_clipped, list({lon: lon, lat: lat} ORDER BY n) AS original
    FROM shape_points GROUP BY shape
    UNION ALL
    SELECT shape_id, true, points FROM shape_clip),
walked AS (
    SELECT *, list_reduce(list_transform(original, lambda p: [p]), lambda kept, p: if(
        abs(p[1].lon - kept[-1].lon) > 5e-5 OR abs(p[1].lat - kept[-1].lat) > 5e-5,
        kept || p, kept)) AS spaced
    FROM given)
SELECT shape_id, is_clipped, len(original)::INTEGER AS total_points,
    CASE WHEN len(original) <= 2 THEN original WHEN spaced[-1] = original[-1] THEN spaced
        ELSE spaced || [original[-1]] END AS points
FROM walked
