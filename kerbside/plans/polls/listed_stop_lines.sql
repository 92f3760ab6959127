-- Every entry by which a poll describes a line of its stop.
SELECT ingest_id, ingested_at, request_stop_id, datetime_polling, position, entry,
    nullif(trim(entry ->> 'label', $blanks), '') AS line_label,
    nullif(trim(entry ->> 'line', $blanks), '') AS line_id
FROM (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry,
        generate_subscripts(entries, 1) AS position
    FROM (
        SELECT * EXCLUDE (body), json_extract(body, '$.data[*].StopInfo[*].lines[*]') AS entries
        FROM parsed_polls))
