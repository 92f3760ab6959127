-- The entries of all usable stop lists.
SELECT ingest_id, ingested_at, position,
    try_cast(regexp_extract(entry ->> 'stop', $integer, 1) AS BIGINT) AS stop_id,
    nullif(trim(entry ->> 'name', $blanks), '') AS name,
    nullif(trim(entry ->> 'postalAddress', $blanks), '') AS address
FROM usable_feed_replies,
    unnest(json_extract(body, '$.data[*].stops[*]')) WITH ORDINALITY u(entry, position)
WHERE resource_kind = 'line_stops'
