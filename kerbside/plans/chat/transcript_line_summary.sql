-- The answers about each line.
SELECT coalesce(upper(label), '') AS line_label, count(*) AS answers,
    count(DISTINCT conv_id) AS conversations, count(*) / sum(count(*)) OVER () AS answer_share,
    count(*) FILTER (has_incident) AS incidents, count(*) FILTER (is_refusal) AS refusals,
    count(*) FILTER (message_id IN (
        SELECT message_id FROM feedback_ingest WHERE feedback_type = 'dislike')) AS disliked
FROM distinct_answers JOIN message_flags USING (message_id)
GROUP BY 1
