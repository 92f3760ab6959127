-- The answer to each request for when a line reaches a stop.
WITH asked AS (
    SELECT request_id, try_cast(regexp_extract(stop_id, $integer, 1) AS BIGINT)::VARCHAR AS stop,
        nullif(lower(trim(line_ref, $blanks)), '') AS line, direction_id AS direction
    FROM rider_requests
    WHERE intent = 'eta'),
matched AS (
    SELECT request_id, stop, line, count(s.line_id) AS matches,
        if(matches = 1, min(s.line_id), NULL) AS line_id, min(s.direction_id) AS direction_id
    FROM asked
    LEFT JOIN served_stops_seed s ON s.stop_id = stop
        AND line IN (lower(s.line_id), lower(s.line_label))
        AND coalesce(direction = s.direction_id, true)
    GROUP BY request_id, stop, line)
SELECT request_id,
    CASE WHEN stop IS NULL OR line IS NULL THEN 'invalid' WHEN matches = 0 THEN 'not_served'
         WHEN matches > 1 THEN 'ask_back' WHEN has_upcoming_bus THEN 'coming'
         ELSE 'no_bus' END AS status,
    matches, g.line_id, g.direction_id, trunc(eta_seconds_1 / 60)::INTEGER AS minutes_1,
    trunc(eta_seconds_2 / 60)::INTEGER AS minutes_2, is_stale, origin_stop_notice
FROM matched m
LEFT JOIN gold_arrivals_merge g
    ON g.stop_id = stop AND g.line_id = m.line_id AND g.direction_id = m.direction_id
