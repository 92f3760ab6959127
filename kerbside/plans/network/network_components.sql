-- Each stop's connected piece, from the transitive closure of lines that share a stop.
WITH RECURSIVE pairs AS (SELECT DISTINCT stop_id, line_id FROM catalog_bootstrap),
meets AS (
    SELECT DISTINCT a.line_id, b.line_id AS other FROM pairs a JOIN pairs b USING (stop_id)),
reaches AS (
    SELECT line_id, other FROM meets
    UNION
    SELECT r.line_id, m.other FROM reaches r JOIN meets m ON m.line_id = r.other),
pieces AS (
    SELECT r.line_id, min(p.stop_id) AS component_id, count(DISTINCT p.stop_id) AS component_stops,
        count(DISTINCT r.other) AS component_lines
    FROM reaches r JOIN pairs p ON p.line_id = r.other
    GROUP BY r.line_id)
SELECT DISTINCT stop_id, component_id, component_stops, component_lines
FROM pairs JOIN pieces USING (line_id)
