-- The stop, line and wait in each answer's prose.
SELECT message_id,
    nullif(regexp_extract(message_text, '(?i)parada\s+(\d{3,})', 1), '') AS stop_id,
    nullif(regexp_extract(message_text, '(?i)l[ií]neas?\s*(\d+)', 1), '') AS line_number,
    nullif(trim(regexp_extract(
        message_text, 'parada\s+\d+\s*\(?([A-Za-zÁÉÍÓÚÑáéíóúñ\s]+)', 1), $blanks), '') AS stop_name,
    nullif(regexp_extract(message_text, '(?i)(?:en|tarda)\s*(\d+)\s*min', 1), '') || ' min'
        AS wait_time
FROM distinct_answers
