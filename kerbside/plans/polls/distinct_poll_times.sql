-- The seconds at which each stop was polled.
SELECT DISTINCT request_stop_id AS stop_id, epoch(datetime_polling)::BIGINT AS second
FROM parsed_polls
WHERE datetime_polling IS NOT NULL
