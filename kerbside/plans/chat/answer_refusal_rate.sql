-- Refusals and empty answers per day and language.
SELECT timezone('UTC', sent_at)::DATE AS sent_date, coalesce(lang, 'unknown') AS lang,
    count(*) AS answers, count(*) FILTER (is_refusal) AS refusals,
    count(*) FILTER (trim(coalesce(message_text, ''), $blanks) = '') AS silent,
    (answers - refusals - silent) / answers AS answered_share
FROM distinct_answers
GROUP BY 1, 2
