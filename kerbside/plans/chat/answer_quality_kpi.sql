-- Success rate and latency per backend and day.
SELECT coalesce(backend, 'unknown') AS backend, timezone('UTC', sent_at)::DATE AS sent_date,
    count(*) AS answers, count(review) AS reviewed,
    count(*) FILTER (review IN ('correct_answer', 'correct_refusal', 'correct_ask_back'))
        AS successes,
    successes / nullif(reviewed, 0) AS success_rate, count(latency_ms) AS timed,
    avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM distinct_answers
GROUP BY 1, 2
