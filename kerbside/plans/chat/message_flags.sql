-- Whether each message is about buses and whether it reports an incident.
SELECT message_id,
    coalesce(regexp_matches(message_text,
        '(?i)bus|autobús|línea|parada|estación|llegad|tard|minuto'), false) AS is_bus_related,
    coalesce(regexp_matches(message_text, '(?i)incidencia|desv[ií]os|corte|aver[ií]a')
        AND NOT regexp_matches(
            regexp_extract(message_text,
                '(?i)([^.,;]*?)(?:incidencia|desv[ií]os|corte|aver[ií]a)', 1),
            '(?i)\b(?:no|sin|ningun|ninguna|ninguno)\b'), false) AS has_incident
FROM distinct_messages
