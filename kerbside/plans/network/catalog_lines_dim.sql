-- Each line with its usual headsigns and whether it calls in the zone.
WITH usual AS (
    SELECT route_id, direction, trim(trip_headsign, $blanks) AS sign
    FROM directed_trips
    WHERE sign <> ''
    GROUP BY route_id, direction, sign
    QUALIFY row_number() OVER (PARTITION BY route_id, direction ORDER BY count(*) DESC, sign) = 1)
SELECT line_id, line_label, a.sign AS name_a, b.sign AS name_b,
    line_id IN (
        SELECT line_id FROM catalog_bootstrap JOIN catalog_stops_dim USING (stop_id) WHERE in_scope
    ) AS in_scope,
    DATE '2026-10-26' AS catalog_loaded_at
FROM route_labels
LEFT JOIN usual a ON a.route_id = line_id AND a.direction = 0
LEFT JOIN usual b ON b.route_id = line_id AND b.direction = 1
