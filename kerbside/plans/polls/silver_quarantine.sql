-- The polls and arrivals that give no observation.
SELECT ingest_id, 0 AS position, request_stop_id,
    if(body IS NULL, 'bad_json', 'bad_datetime') AS reason,
    NULL::VARCHAR AS line_label, NULL::VARCHAR AS bus_id
FROM parsed_polls
WHERE datetime_polling IS NULL
UNION ALL
SELECT ingest_id, position, request_stop_id, 'missing_keys', line_label, bus_id
FROM listed_arrivals
WHERE datetime_polling IS NOT NULL AND (line_label IS NULL OR bus_id IS NULL)
UNION ALL
SELECT ingest_id, position, request_stop_id, 'unresolved_line', line_label, bus_id
FROM resolved_arrivals
WHERE line_id IS NULL
