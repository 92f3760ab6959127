-- Each sample of a bus with the minutes since the line's previous one.
SELECT *, (epoch_us(observed_at) - lag(epoch_us(observed_at)) OVER (
    PARTITION BY line_id, day_window ORDER BY observed_at, bus_id)) / 6e7 AS gap_minutes
FROM (
    SELECT line_id, if(day_type = 'LA', 'weekday', 'weekend') AS day_window, bus_id,
        min(datetime_polling) AS observed_at, count(*) AS source_rows
    FROM arrival_history
    WHERE map_ok AND line_id IS NOT NULL AND bus_id IS NOT NULL AND day_type IN ('LA', 'SA', 'FE')
    GROUP BY line_id, day_window, bus_id, floor(epoch(datetime_polling) / 60))
