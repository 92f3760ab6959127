-- The different observations that share a row key.
SELECT _rk, stop_id, line_id, bus_id, datetime_polling, count(*) AS arrivals,
    count(*) OVER (PARTITION BY _rk) AS combinations
FROM resolved_arrivals
WHERE line_id IS NOT NULL
GROUP BY _rk, stop_id, line_id, bus_id, datetime_polling
QUALIFY combinations > 1
