-- The facts of the latest poll of each stop, line and direction, soonest bus first.
SELECT *, row_number() OVER (
    PARTITION BY stop_id, line_id, direction_id ORDER BY eta_seconds NULLS LAST, bus_id) AS slot
FROM (
    SELECT * FROM kept_poll_facts
    QUALIFY datetime_polling = max(datetime_polling) OVER (
        PARTITION BY stop_id, line_id, direction_id))
