-- The readable points of each shape, numbered along the route.
SELECT trim(p.shape_id, $blanks) AS shape,
    try_cast(regexp_extract(shape_pt_lon, $number, 1) AS DOUBLE) AS lon,
    try_cast(regexp_extract(shape_pt_lat, $number, 1) AS DOUBLE) AS lat,
    try_cast(regexp_extract(shape_pt_sequence, $integer, 1) AS BIGINT) AS seq,
    row_number() OVER (PARTITION BY shape ORDER BY seq, lon, lat) AS n
FROM gtfs_shapes p
WHERE shape <> '' AND lon IS NOT NULL AND lat IS NOT NULL AND seq IS NOT NULL
