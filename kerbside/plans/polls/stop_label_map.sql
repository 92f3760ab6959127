-- The labels and lines that the API pairs at each stop.
SELECT request_stop_id AS stop_id, line_label, line_id, count(DISTINCT ingest_id) AS polls,
    min(datetime_polling) AS first_seen, max(datetime_polling) AS last_seen,
    count(*) OVER (PARTITION BY request_stop_id, line_label) > 1 AS is_ambiguous
FROM listed_stop_lines
WHERE datetime_polling IS NOT NULL AND line_label IS NOT NULL AND line_id IS NOT NULL
GROUP BY request_stop_id, line_label, line_id
