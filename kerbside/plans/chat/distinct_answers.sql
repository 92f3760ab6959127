-- Each answer once, with its line, its latency and whether it is a refusal.
SELECT a.*, q.message_text AS question_text,
    nullif(regexp_extract(a.message_text, '(?i)líneas?\s*([A-Z]?\d+[A-Z]?)', 1), '') AS label,
    if(q.sent_at <= a.sent_at, (epoch_us(a.sent_at) - epoch_us(q.sent_at)) / 1000, NULL)
        AS latency_ms,
    coalesce(list_bool_or(list_transform([
        'no tengo suficiente información', 'no se espera la llegada de un bus',
        'no hay ningún autobús próximo', 'especificar el nombre de la parada', 'no puedo obtener',
        'no he podido obtener', 'no he podido acceder', 'problema técnico', 'error técnico',
        'intenta de nuevo más tarde', 'intenta consultarlo de nuevo',
        'no puedo acceder a los datos', 'no puedo acceder a la información'],
        lambda phrase: contains(lower(a.message_text), phrase))), false) AS is_refusal
FROM distinct_messages a LEFT JOIN distinct_messages q ON q.message_id = a.reply_to
WHERE a.speaker = 'agent'
