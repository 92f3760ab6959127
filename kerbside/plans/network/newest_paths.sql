-- The newest usable stop list of each line and path.
SELECT resource_key[:-3] AS line_id, if(resource_key[-1] = '1', 1, 2) AS path, ingest_id
FROM usable_feed_replies
WHERE resource_kind = 'line_stops' AND resource_key[-2:] IN (':1', ':2')
    AND trim(line_id, $blanks) <> ''
QUALIFY row_number() OVER (PARTITION BY resource_key ORDER BY ingested_at DESC, ingest_id DESC) = 1
