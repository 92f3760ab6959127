-- The first stop of each name in the zone.
SELECT upper(trim(s.stop_name, $blanks)) AS name_key, stop_id,
    trim(s.stop_name, $blanks) AS stop_name, stop_lat, stop_lon,
    count(*) OVER (PARTITION BY name_key) AS stop_count
FROM catalog_stops_dim s
WHERE in_scope AND name_key <> ''
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY stop_id) = 1
