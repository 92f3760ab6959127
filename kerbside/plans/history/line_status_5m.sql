-- Each line's checks, stops, buses and mean wait per five minutes.
WITH checks AS (
    SELECT line_id, stop_id,
        to_timestamp(floor(epoch(datetime_polling) / 300) * 300) AS window_start,
        min(eta_seconds) FILTER (bus_id IS NOT NULL) AS wait, list(bus_id) AS seen
    FROM arrival_history
    WHERE map_ok AND line_id IS NOT NULL
    GROUP BY line_id, stop_id, datetime_polling)
SELECT line_id, window_start, count(*) AS checks, count(wait) AS checks_with_bus,
    count(DISTINCT stop_id) AS stops, len(list_distinct(flatten(list(seen)))) AS buses,
    avg(wait) AS mean_wait_seconds
FROM checks
GROUP BY ALL
