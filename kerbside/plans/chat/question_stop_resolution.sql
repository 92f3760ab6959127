-- The stops that each question means, found by comparing it with every name.
WITH named AS (
    SELECT stop_id, list_sort(list(DISTINCT line_id)) AS lines,
        regexp_extract_all(strip_accents(upper(min(stop_name))), '[A-Z0-9]+') AS name_words
    FROM served_stops_seed GROUP BY stop_id),
asked AS (
    SELECT question_key, stop_ref, regexp_extract_all(text, '[A-Z0-9]+') AS words
    FROM question_intent_routing JOIN folded_questions USING (question_key)),
starts AS (
    SELECT question_key, min(place) AS first_word
    FROM (
        SELECT question_key, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM asked WHERE stop_ref IS NULL)
    WHERE regexp_full_match(word, '[A-Z]{3,}') AND word IN (SELECT unnest(name_words) FROM named)
        AND word NOT IN
            ('LOS', 'LAS', 'DEL', 'POR', 'CON', 'UNA', 'QUE', 'PARA', 'DON', 'DONA', 'SAN', 'SANTA')
    GROUP BY question_key),
tried AS (
    SELECT DISTINCT question_key,
        array_to_string(words[first_word:first_word + more], ' ') AS phrase
    FROM asked JOIN starts USING (question_key),
        (SELECT unnest(range(max(len(name_words)))) AS more FROM named)),
found AS (
    (SELECT question_key, phrase, stop_id, lines
    FROM tried JOIN named
        ON contains(' ' || array_to_string(name_words, ' ') || ' ', ' ' || phrase || ' ')
    QUALIFY length(phrase) = max(length(phrase)) OVER (PARTITION BY question_key))
    UNION ALL
    SELECT question_key, NULL, stop_id, lines
    FROM asked JOIN named ON try_cast(stop_ref AS BIGINT) = stop_id::BIGINT)
SELECT question_key,
    CASE count(DISTINCT lines) WHEN 0 THEN if(stop_ref IS NULL, 'no_stop', 'unknown_stop')
        WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
    phrase, count(stop_id) AS candidates,
    if(status = 'resolved', list(stop_id ORDER BY stop_id), []) AS stop_ids
FROM asked LEFT JOIN found USING (question_key)
GROUP BY question_key, stop_ref, phrase
