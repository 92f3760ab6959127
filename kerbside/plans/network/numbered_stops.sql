-- The schedule's stop rows with their stop number, null if they have none.
SELECT *, try_cast(
    CASE WHEN regexp_full_match(trim(stop_id, $blanks), '-?\d+') THEN trim(stop_id, $blanks)
         ELSE regexp_extract(trim(stop_id, $blanks), '\d+$') END AS BIGINT) AS number
FROM gtfs_stops
