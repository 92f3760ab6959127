-- The stop, position and line that the map shows for each answer.
WITH told AS (
    SELECT message_id,
        coalesce(f.stop_id, nullif(m.stop_id, ''),
            nullif(regexp_extract(question_text, '(?i)parada\s+(\d{3,})', 1), '')) AS stop,
        coalesce(f.line_number, nullif(m.line_number, '')) AS line_label,
        coalesce(f.stop_name, m.stop_name) AS name
    FROM distinct_answers
    JOIN answer_fields_extract f USING (message_id)
    JOIN answer_metadata_extract m USING (message_id))
SELECT message_id, stop AS stop_id, line_label,
    CASE WHEN s.stop_id IS NOT NULL THEN 'id' WHEN n.stop_id IS NOT NULL THEN 'name'
        ELSE 'none' END AS located_by,
    coalesce(s.stop_lat, n.stop_lat) AS lat, coalesce(s.stop_lon, n.stop_lon) AS lon
FROM told
LEFT JOIN catalog_stops_dim s
    ON s.in_scope AND s.stop_id = try_cast(regexp_extract(stop, $integer, 1) AS BIGINT)
LEFT JOIN stop_name_index n ON n.name_key = upper(name)
