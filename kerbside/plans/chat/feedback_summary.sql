-- Likes and dislikes per backend and day.
WITH counted AS (
    SELECT * FROM feedback_ingest
    WHERE status = 'ok'
    QUALIFY message_id IS NULL
        OR row_number() OVER (PARTITION BY message_id ORDER BY voted_at, entry_id) = 1)
SELECT coalesce(v.backend, m.backend, 'unknown') AS backend,
    timezone('UTC', voted_at)::DATE AS vote_date, count(*) FILTER (feedback_type = 'like') AS likes,
    count(*) FILTER (feedback_type = 'dislike') AS dislikes, likes / count(*) AS like_share
FROM counted v LEFT JOIN distinct_messages m USING (message_id)
GROUP BY 1, 2
