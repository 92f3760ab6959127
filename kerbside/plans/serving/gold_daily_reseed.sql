-- How the served combinations differ between the replies of earlier days and all replies.
WITH earlier_paths AS (
    SELECT resource_key[:-3] AS line_id, if(resource_key[-1] = '1', 0, 1) AS direction_id, ingest_id
    FROM usable_feed_replies
    WHERE resource_kind = 'line_stops' AND resource_key[-2:] IN (':1', ':2')
        AND trim(line_id, $blanks) <> '' AND ingested_at < TIMESTAMPTZ '2026-10-26 00:00:00Z'
    QUALIFY row_number() OVER (
        PARTITION BY resource_key ORDER BY ingested_at DESC, ingest_id DESC) = 1),
earlier AS (
    SELECT stop_id::VARCHAR AS stop_id, line_id, direction_id, min(position) = 1 AS was_terminus
    FROM earlier_paths JOIN listed_stops USING (ingest_id) JOIN catalog_stops_dim USING (stop_id)
    WHERE in_scope
    GROUP BY ALL)
SELECT stop_id, line_id, direction_id,
    CASE WHEN was_terminus IS NULL THEN 'added' WHEN is_terminus IS NULL THEN 'removed'
        ELSE 'kept' END AS change,
    was_terminus, is_terminus
FROM earlier FULL JOIN served_stops_seed USING (stop_id, line_id, direction_id)
