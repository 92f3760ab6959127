-- The fewest rides to each stop from the stop with the most lines.
WITH RECURSIVE pairs AS (SELECT DISTINCT stop_id, line_id FROM catalog_bootstrap),
origin AS (
    SELECT stop_id AS origin_stop_id FROM pairs
    GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 1),
meets AS (
    SELECT DISTINCT a.line_id, b.line_id AS other FROM pairs a JOIN pairs b USING (stop_id)),
journeys AS (
    SELECT line_id, 1 AS taken FROM pairs JOIN origin ON stop_id = origin_stop_id
    UNION
    SELECT other, taken + 1 FROM journeys JOIN meets USING (line_id)
    WHERE taken < (SELECT count(DISTINCT line_id) FROM pairs))
SELECT stop_id, origin_stop_id, if(stop_id = origin_stop_id, 0, min(taken)) AS rides
FROM origin, pairs LEFT JOIN journeys USING (line_id)
GROUP BY stop_id, origin_stop_id
