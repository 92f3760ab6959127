-- Where each served stop and its two next buses are.
WITH buses AS (
    SELECT *, if(len(coordinates) = 2 AND list_count(coordinates) = 2, coordinates, NULL) AS point
    FROM latest_poll_slots
    WHERE eta_seconds IS NOT NULL)
SELECT stop_id, line_id, direction_id, stop_lat, stop_lon,
    any_value(bus_id) FILTER (slot = 1) AS bus_id_1,
    any_value(point[2]) FILTER (slot = 1) AS bus_lat_1,
    any_value(point[1]) FILTER (slot = 1) AS bus_lon_1,
    any_value(bus_id) FILTER (slot = 2) AS bus_id_2,
    any_value(point[2]) FILTER (slot = 2) AS bus_lat_2,
    any_value(point[1]) FILTER (slot = 2) AS bus_lon_2
FROM served_stops_seed LEFT JOIN buses USING (stop_id, line_id, direction_id)
GROUP BY ALL
