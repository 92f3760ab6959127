-- Every arrival of every poll, with its cleaned fields.
SELECT ingest_id, ingested_at, request_stop_id, datetime_polling, is_newest,
    ordinal::INTEGER AS position,
    coalesce(try_cast(regexp_extract(a ->> 'stop', $integer, 1) AS BIGINT), request_stop_id)
        AS stop_id,
    nullif(trim(a ->> 'line', $blanks), '') AS line_label,
    nullif(trim(a ->> 'bus', $blanks), '') AS bus_id,
    nullif(trim(a ->> 'destination', $blanks), '') AS destination,
    try_cast(regexp_extract(a ->> 'estimateArrive', $integer, 1) AS INTEGER) AS eta_seconds,
    list_transform(json_extract_string(a, '$.geometry.coordinates[*]'),
        lambda c: try_cast(regexp_extract(c, $number, 1) AS DOUBLE)) AS coordinates
FROM (
    SELECT * EXCLUDE (body), unnest(json_extract(body, '$.data[*].Arrive[*]')) AS a,
        unnest(range(1, arrivals + 1)) AS ordinal
    FROM parsed_polls)
