-- Each line with the label that riders see.
SELECT route_id AS line_id,
    coalesce(min(nullif(trim(route_short_name, $blanks), '')), route_id) AS line_label
FROM gtfs_routes
WHERE trim(route_id, $blanks) <> ''
GROUP BY route_id
