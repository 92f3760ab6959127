-- The approaches of buses to stops that ended with their arrival.
WITH seen AS (
    SELECT stop_id, line_id, bus_id, datetime_polling AS seen_at, min(eta_seconds) AS eta,
        min(direction_id) AS direction,
        coalesce(epoch_us(seen_at) - epoch_us(lag(seen_at) OVER (
            PARTITION BY stop_id, line_id, bus_id ORDER BY seen_at)) > 180e6, true) AS opens
    FROM arrival_history
    WHERE map_ok AND line_id IS NOT NULL AND bus_id IS NOT NULL AND eta_seconds >= 0
    GROUP BY stop_id, line_id, bus_id, seen_at)
SELECT stop_id, line_id, bus_id, first_seen_at, min(direction) AS direction_id,
    arg_min(eta, seen_at) AS first_eta_seconds, count(*) AS sightings,
    max(seen_at) + to_seconds(arg_max(eta, seen_at)) AS passed_at
FROM (
    SELECT *, max(seen_at) FILTER (opens) OVER (
        PARTITION BY stop_id, line_id, bus_id ORDER BY seen_at) AS first_seen_at
    FROM seen)
GROUP BY stop_id, line_id, bus_id, first_seen_at
HAVING arg_max(eta, seen_at) <= 60
