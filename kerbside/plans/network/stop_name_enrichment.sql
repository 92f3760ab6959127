-- Each stop's schedule name, filled out with the operator's name and address.
WITH api AS (
    SELECT stop_id,
        any_value(name ORDER BY ingested_at DESC, ingest_id DESC, position DESC) AS api_name,
        any_value(address ORDER BY ingested_at DESC, ingest_id DESC, position DESC) AS address
    FROM listed_stops
    GROUP BY stop_id)
SELECT stop_id, coalesce(nullif(trim(s.stop_name, $blanks), ''), api_name) AS stop_name,
    CASE WHEN trim(s.stop_name, $blanks) <> '' THEN 'gtfs'
         WHEN api_name IS NOT NULL THEN 'api' ELSE 'none' END AS name_source,
    api_name, address
FROM catalog_stops_dim s LEFT JOIN api USING (stop_id)
