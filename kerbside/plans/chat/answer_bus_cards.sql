-- The card of each answer that names a line and is no refusal.
WITH told AS (
    SELECT message_id, label, message_text AS t,
        nullif(regexp_extract(t, '(?i)parada\s+(\d{3,})', 1), '') AS digits,
        '(?i)(?:siguiente|segundo)(?: bus| autobús)?[\s:]*(?:pasará |llegará |en )?(\d+)\s*min'
            AS p,
        regexp_extract(t, p, 1) AS second_bus, regexp_replace(t, p, '') AS rest
    FROM distinct_answers
    WHERE label IS NOT NULL AND NOT is_refusal)
SELECT message_id, label AS line_label, digits AS stop_id,
    CASE WHEN digits IS NULL THEN regexp_extract(t,
            '(?i)(?:parada|estación)\s+(?:de\s+)?([A-ZÁÉÍÓÚÑ]+(?:\s*[-–—]\s*[A-ZÁÉÍÓÚÑ]+)*)', 1)
         ELSE coalesce(nullif(trim(s.stop_name, $blanks), ''), 'Parada ' || digits)
    END AS stop_name,
    trim(regexp_extract(t, '(?i)(?:con\s+destino|hacia|→)\s+([A-ZÁÉÍÓÚÑ][A-ZÁÉÍÓÚÑ\s-]+)', 1),
        $blanks) AS destination,
    coalesce(try_cast(regexp_extract(rest, '(?i)(?:en|tarda|:)\s*(\d+)\s*min', 1) AS INTEGER), 0)
        AS first_minutes,
    try_cast(second_bus AS INTEGER) AS second_minutes
FROM told LEFT JOIN catalog_stops_dim s ON s.stop_id = try_cast(digits AS BIGINT) AND in_scope
