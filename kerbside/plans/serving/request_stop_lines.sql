-- The scheduled lines of each stop whose board was requested.
SELECT request_id, if(s.stop_id IS NULL, 'unknown_stop', 'answered') AS status, s.stop_name,
    list_sort(list_distinct(list(line_label))) AS line_labels
FROM rider_requests r
LEFT JOIN catalog_stops_dim s
    ON s.stop_id = try_cast(regexp_extract(r.stop_id, $integer, 1) AS BIGINT)
LEFT JOIN catalog_bootstrap b ON b.stop_id = s.stop_id
WHERE intent = 'board'
GROUP BY request_id, s.stop_id, s.stop_name
