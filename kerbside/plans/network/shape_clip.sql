-- Each shape's first passage through the map zone, or all of it if that is less than a line.
WITH placed AS (
    SELECT *, 2 * 6371 * asin(sqrt(sin(radians(lat - 40.416729) / 2) ** 2
        + cos(radians(lat)) * cos(radians(40.416729)) * sin(radians(lon + 3.703339) / 2) ** 2))
        <= 1.2 AS inside
    FROM shape_points),
entered AS (SELECT *, min(n) FILTER (inside) OVER (PARTITION BY shape) AS entry FROM placed),
passing AS (
    SELECT *, n BETWEEN entry
        AND coalesce(min(n) FILTER (n > entry AND NOT inside) OVER (PARTITION BY shape), n) AS kept
    FROM entered)
SELECT shape AS shape_id, count(*)::INTEGER AS total_points,
    if(count(*) FILTER (kept) < 2, count(*), count(*) FILTER (kept))::INTEGER AS point_count,
    count(*) FILTER (kept) < 2 AS used_full_shape,
    if(used_full_shape, list({lon: lon, lat: lat} ORDER BY n),
        list({lon: lon, lat: lat} ORDER BY n) FILTER (kept)) AS points
FROM passing
GROUP BY shape
