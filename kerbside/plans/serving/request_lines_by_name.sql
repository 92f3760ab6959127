-- The lines at the stops in the zone that each search finds.
WITH found AS (
    SELECT request_id, stop_id, list_sort(list_distinct(list(line_label))) AS labels
    FROM request_stop_search LEFT JOIN catalog_bootstrap USING (stop_id)
    WHERE in_scope
    GROUP BY ALL)
SELECT request_id,
    CASE count(DISTINCT labels) WHEN 0 THEN 'not_found' WHEN 1 THEN 'answered'
        ELSE 'ask_back' END AS status,
    count(labels) AS candidates, list_sort(list_distinct(flatten(list(labels)))) AS line_labels
FROM rider_requests LEFT JOIN found USING (request_id)
WHERE intent = 'search'
GROUP BY request_id
