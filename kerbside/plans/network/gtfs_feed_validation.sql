-- How many rows of the schedule fail each check.
SELECT 'stop_without_number' AS check_name, count(*) AS checked_rows,
    count(*) - count(number) AS bad_rows, false AS is_fatal
FROM numbered_stops
UNION ALL
SELECT 'stop_number_repeated', count(*), count(number) - count(DISTINCT number), false
FROM numbered_stops
UNION ALL
SELECT 'stop_without_position', count(*), count(*) FILTER (
    (regexp_matches(stop_lat, $number) AND regexp_matches(stop_lon, $number)) IS NOT TRUE), false
FROM gtfs_stops
UNION ALL
SELECT 'trip_unknown_route', count(*),
    count(*) FILTER ((route_id IN (SELECT line_id FROM route_labels)) IS NOT TRUE), false
FROM gtfs_trips
UNION ALL
SELECT 'trip_bad_direction', count(*), count(*) FILTER ((direction IN (0, 1)) IS NOT TRUE),
    count(*) FILTER (trim(direction_id, $blanks) <> '') = 0
FROM directed_trips
UNION ALL
SELECT 'call_unknown_trip', count(*), count(*) FILTER ((trim(trip_id, $blanks) <> ''
    AND trip_id IN (SELECT trip_id FROM gtfs_trips)) IS NOT TRUE), false
FROM gtfs_stop_times
UNION ALL
SELECT 'call_unknown_stop', count(*), count(*) FILTER ((trim(stop_id, $blanks) <> ''
    AND stop_id IN (SELECT stop_id FROM gtfs_stops)) IS NOT TRUE), false
FROM gtfs_stop_times
