-- One row per stop number, with its position and whether it lies in the zone.
WITH kept AS (
    SELECT *,
        try_cast(regexp_extract(stop_lat, $number, 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(stop_lon, $number, 1) AS DOUBLE) AS lon,
        (lat IS NULL AND trim(coalesce(stop_lat, ''), $blanks) <> '')
            OR (lon IS NULL AND trim(coalesce(stop_lon, ''), $blanks) <> '') AS garbled
    FROM numbered_stops
    WHERE number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY stop_id, coalesce(stop_name, ''),
        coalesce(stop_lat, ''), coalesce(stop_lon, '')) = 1)
SELECT number AS stop_id, nullif(stop_name, '') AS stop_name,
    if(garbled, NULL, lat) AS stop_lat, if(garbled, NULL, lon) AS stop_lon,
    NULL::VARCHAR AS direction_text,
    coalesce(2 * 6371000 * asin(sqrt(sin(radians(lat - 40.416729) / 2) ** 2
        + cos(radians(lat)) * cos(radians(40.416729)) * sin(radians(lon + 3.703339) / 2) ** 2))
        <= 600, false) AS in_scope,
    DATE '2026-10-26' AS catalog_loaded_at
FROM kept
