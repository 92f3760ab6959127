-- The arrivals that have a time, a label and a bus, with their line, direction and row key.
WITH reported AS (
    SELECT ingest_id, line_label, arg_max(line_id, position) AS by_payload
    FROM listed_stop_lines WHERE line_id IS NOT NULL GROUP BY ALL),
at_stop AS (
    SELECT stop_id, line_label, min(line_id) AS by_stop FROM catalog_bootstrap GROUP BY ALL),
anywhere AS (SELECT line_label, min(line_id) AS by_label FROM catalog_lines_dim GROUP BY ALL),
lined AS (
    SELECT a.*, coalesce(by_payload, by_stop, by_label) AS line_id,
        CASE WHEN by_payload IS NOT NULL THEN 'stop_info' WHEN by_stop IS NOT NULL THEN 'stop_line'
             WHEN by_label IS NOT NULL THEN 'line' ELSE 'unresolved' END AS source,
        strftime(timezone('UTC', datetime_polling), '%Y-%m-%dT%H:%M:%S') AS time_text
    FROM listed_arrivals a
    LEFT JOIN reported USING (ingest_id, line_label)
    LEFT JOIN at_stop USING (stop_id, line_label)
    LEFT JOIN anywhere USING (line_label)
    WHERE datetime_polling IS NOT NULL AND line_label IS NOT NULL AND bus_id IS NOT NULL)
SELECT a.*, sha256(stop_id || line_id || bus_id || time_text) AS _rk,
    trim(strip_accents(upper(destination)), $blanks) AS sign,
    coalesce(sign = trim(strip_accents(upper(name_a)), $blanks), false) AS shows_0,
    coalesce(sign = trim(strip_accents(upper(name_b)), $blanks), false) AS shows_1,
    if(shows_0 = shows_1, NULL, shows_1::INTEGER) AS direction_id
FROM lined a LEFT JOIN catalog_lines_dim USING (line_id)
