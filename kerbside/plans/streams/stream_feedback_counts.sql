-- Likes, dislikes and rejects per channel and hour.
SELECT channel, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start,
    count(*) FILTER (feedback_type = 'like') AS likes,
    count(*) FILTER (feedback_type = 'dislike') AS dislikes,
    count(*) FILTER (status <> 'ok') AS rejected
FROM feedback_log JOIN feedback_ingest USING (entry_id)
GROUP BY 1, 2
