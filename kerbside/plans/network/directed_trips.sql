-- The schedule's trips with their direction as a number.
SELECT *, try_cast(regexp_extract(direction_id, $integer, 1) AS INTEGER) AS direction
FROM gtfs_trips
