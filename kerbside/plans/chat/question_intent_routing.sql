-- What each question asks for, and in which language to reply.
WITH referring AS (
    SELECT *,
        regexp_extract(text, '\b(?:PARADA|STOP)\s+(\d+)\b|\b(\d+)\s*정류장', ['a', 'b']) AS stop,
        regexp_extract(text,
            '\b(?:LINEA?|(?:AUTO)?BUS|EL|AL|LA)\s+([A-Z]?\d+[A-Z]?)\b|\b([A-Z]?\d+[A-Z]?)번',
            ['a', 'b']) AS line
    FROM folded_questions)
SELECT question_key,
    CASE WHEN regexp_matches(text, '\b(BILLETES?|TARIFAS?|CUANTO\s+CUESTA|LLEN[OA]|OCUPACION'
                || '|POR\s+QUE|TICKETS?|FARES?|CROWDED|WHY)\b|요금') THEN 'unsupported'
         WHEN regexp_matches(text,
                '\b(INCIDENCIAS?|DESVIOS?|AVERIAS?|VA\s+NORMAL|ALERTS?|DISRUPTIONS?)\b|우회')
            THEN 'alert'
         WHEN regexp_matches(text, '\b(FRECUENCIA|CADA\s+CUANTO|HOW\s+OFTEN)\b|배차')
            THEN 'frequency'
         WHEN NOT regexp_matches(text, '\b((AUTO)?BUS(ES)?|LINEA?S?|PARADA|STOP'
                || '|(LLEGA|PASA|TARDA|VIENE)N?|QUEDA|FALTA|VOY|COJO)\b|버스|정류장|노선')
            THEN 'off_topic'
         WHEN concat(line.a, line.b) <> '' THEN 'eta'
         WHEN regexp_matches(text, '\bLINEA?S?\b|노선') THEN 'lines'
         ELSE 'board' END AS intent,
    nullif(concat(stop.a, stop.b), '') AS stop_ref,
    nullif(concat(line.a, line.b), '') AS line_ref,
    CASE WHEN regexp_matches(text,
                '\b(FIN(ES)?\s+DE\s+SEMANA|SABADOS?|DOMINGOS?|FESTIVOS?|WEEKENDS?)\b|주말')
            THEN 'weekend'
         WHEN regexp_matches(text, '\b(ENTRE\s+SEMANA|LABORABLES?|WEEKDAYS?)\b|평일')
            THEN 'weekday' END AS day_window,
    CASE WHEN lang IN ('es', 'en', 'ko') THEN lang
         WHEN regexp_matches(text, '[\x{1100}-\x{11FF}\x{AC00}-\x{D7A3}]') THEN 'ko'
         WHEN regexp_matches(text, '\b(HOW|WHAT|WHICH|WHEN|WHERE|WHY|ANY|IS|THE)\b') THEN 'en'
         ELSE 'es' END AS reply_lang
FROM referring
