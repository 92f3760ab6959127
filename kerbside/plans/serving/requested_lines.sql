-- How many served lines each request names, and the line if it is only one.
SELECT request_id, intent, lower(trim(day_window, $blanks)) AS asked_window,
    count(DISTINCT s.line_id) AS lines, if(lines = 1, min(s.line_id), NULL) AS line_id
FROM rider_requests
LEFT JOIN (SELECT DISTINCT line_id, lower(unnest([line_id, line_label])) AS name
           FROM served_stops_seed) s ON name = lower(trim(line_ref, $blanks))
GROUP BY request_id, intent, asked_window
