-- Polls and arrivals per stop and minute.
SELECT request_stop_id AS stop_id,
    to_timestamp(floor(epoch(datetime_polling) / 60) * 60) AS window_start, count(*) AS polls,
    sum(p.arrivals)::BIGINT AS arrivals, count(*) FILTER (p.arrivals = 0) AS empty_polls
FROM parsed_polls p
WHERE datetime_polling IS NOT NULL
GROUP BY 1, 2
