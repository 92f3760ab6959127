-- Where the operator's served stops and the schedule disagree inside the zone.
WITH operator AS (
    SELECT stop_id::BIGINT AS stop_id, line_id, direction_id, is_terminus FROM served_stops_seed),
scheduled AS (
    SELECT stop_id, line_id, direction_id, is_terminus
    FROM catalog_bootstrap JOIN catalog_stops_dim USING (stop_id) WHERE in_scope)
SELECT stop_id, line_id, direction_id, 'operator_only' AS difference
FROM operator ANTI JOIN scheduled USING (stop_id, line_id, direction_id)
UNION ALL
SELECT stop_id, line_id, direction_id, 'gtfs_only'
FROM scheduled ANTI JOIN operator USING (stop_id, line_id, direction_id)
UNION ALL
SELECT stop_id, line_id, direction_id, 'terminus'
FROM scheduled JOIN operator USING (stop_id, line_id, direction_id)
WHERE scheduled.is_terminus <> operator.is_terminus
