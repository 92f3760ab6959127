-- The schedule direction with which each of the operator's paths shares the most stops.
SELECT p.line_id, p.path, count(DISTINCT e.stop_id) AS listed_stops,
    count(DISTINCT b.stop_id) FILTER (b.direction_id = 0) AS shared_0,
    count(DISTINCT b.stop_id) FILTER (b.direction_id = 1) AS shared_1,
    if(shared_0 = shared_1, NULL, (shared_1 > shared_0)::INTEGER) AS best_direction,
    CASE best_direction WHEN p.path - 1 THEN 'confirmed' WHEN 2 - p.path THEN 'reversed'
        ELSE 'undecided' END AS verdict
FROM newest_paths p
LEFT JOIN listed_stops e USING (ingest_id)
LEFT JOIN catalog_bootstrap b ON b.line_id = p.line_id AND b.stop_id = e.stop_id
GROUP BY p.line_id, p.path
